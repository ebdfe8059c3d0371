"""Entry point for ``python -m laneledger`` and for ``spark-submit``."""

from laneledger.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
