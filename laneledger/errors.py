"""Exceptions raised to abort a billing job."""


class BillingError(Exception):
    """Base class for all errors raised by this library."""


class InputError(BillingError):
    """An input is missing or does not have the expected layout."""


class OutputError(BillingError):
    """Writing the output would overwrite files that were not created by a job."""


class UnpricedParcelsError(BillingError):
    """A run in strict mode found parcels that cannot be priced from the lookup tables."""


class ControlTotalError(BillingError):
    """The row count of the output files does not match the number of priced rows."""


class WorkspaceError(BillingError):
    """No shared directory for intermediate results is configured on the cluster."""
