"""Test relay rates, account groups and spelling suggestions against brute-force implementations."""

from collections import Counter
from heapq import heappop, heappush
from random import Random
from re import fullmatch
from string import ascii_lowercase, ascii_uppercase

from laneledger import jobs
from laneledger.specs import expand_placeholders
from tests.support.comparing import sort_rows, collect_sorted_rows, run_sql
from tests.support.tables import make_lane, read_rows, make_shipments, write_tables

SPACES = " \N{NO-BREAK SPACE}"


def expected_relays(data_dir):
    graph = {}
    for row in read_rows(data_dir, "lane_rates"):
        origin = row["origin"]
        dest = row["dest"]
        rate_text = (row["rate_0"] or "").replace(",", "")
        rate = int(rate_text) if fullmatch(r" *[+-]?[0-9]{1,12} *", rate_text) else 0
        if origin and dest and origin != dest and rate > 0:
            adjacent = graph.setdefault(origin, {})
            adjacent[dest] = min(rate, adjacent.get(dest, rate))
    lane_counts = Counter(
        (row["origin"], row["dest"]) for row in read_rows(data_dir, "shipments")
    )
    for origin, direct_rates in graph.items():
        visited, queue = set(), [(0, 0, origin)]
        while queue:
            cost, hops, node = heappop(queue)
            if node not in visited:
                visited.add(node)
                if hops:
                    yield origin, node, direct_rates.get(node), cost, hops, lane_counts[
                        origin, node
                    ]
                for adjacent, rate in graph.get(node, {}).items():
                    heappush(queue, (cost + rate, hops + 1, adjacent))


def expected_groups(data_dir):
    rows = [
        row for row in read_rows(data_dir, "shipments") if row["shipper_id"] is not None
    ]
    groups = {row["shipper_id"]: {row["shipper_id"]} for row in rows}
    first_shipper_by_payer = {}
    for row in rows:
        name = (row["billing_name"] or "").strip(" ")
        if payer := name.translate(str.maketrans(ascii_lowercase, ascii_uppercase)):
            linked_shipper = first_shipper_by_payer.setdefault(payer, row["shipper_id"])
            merged = groups[row["shipper_id"]] | groups[linked_shipper]
            groups |= dict.fromkeys(merged, merged)
    counts = Counter(
        row["shipper_id"] for row in rows if row["tracking_id"] is not None
    )
    for shipper, group in groups.items():
        yield shipper, min(group), len(group), counts[shipper], sum(
            counts[s] for s in group
        )


def edit_distance(left, right):
    row = range(len(right) + 1)
    for i, a in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(row[j] + 1, prev_row[j + 1] + 1, prev_row[j] + (a != b)))
    return row[-1]


def expected_suggestions(data_dir):
    def normalize(name):
        return name.strip(SPACES).upper()

    for column in ("origin", "dest"):
        known_names = {row[column] for row in read_rows(data_dir, "lane_rates")} - {
            None,
            "",
        }
        for name, count in Counter(
            row[column] for row in read_rows(data_dir, "shipments")
        ).items():
            if name is not None and name not in known_names:
                distances = (
                    (edit_distance(normalize(name), normalize(other)), other)
                    for other in known_names
                )
                distance, best_match = min(
                    (d for d in distances if d[0] <= 2), default=(None, None)
                )
                yield column, name, count, best_match, distance


def test_relay_rates_match_shortest_paths(spark, any_dir):
    assert collect_sorted_rows(jobs.cheapest_relay_rates(spark, any_dir)) == sort_rows(
        expected_relays(any_dir)
    )


def test_relays_support_long_paths_and_break_ties_by_fewest_hops(spark, tmp_path):
    ring = [make_lane(f"C{n}", f"C{(n + 1) % 21}", ["10"]) for n in range(21)]
    shortcuts = [make_lane("C0", "C3", ["30"]), make_lane("C5", "C9", ["41"])]
    data_dir = write_tables(tmp_path, lane_rates=ring + shortcuts)
    assert collect_sorted_rows(jobs.cheapest_relay_rates(spark, data_dir)) == sort_rows(
        expected_relays(data_dir)
    )


def test_account_groups_match_shipper_payer_connected_components(spark, any_dir):
    groups = jobs.shipper_account_groups(spark, any_dir)
    assert collect_sorted_rows(groups) == sort_rows(expected_groups(any_dir))


def test_chain_and_star_graphs_each_form_one_group(spark, tmp_path):
    ids = Random(3).sample(range(-500, 500), 600)
    chain = [(ids[n + step], f"Payer {n}") for n in range(299) for step in (0, 1)]
    star = [(shipper, "Marketplace") for shipper in ids[300:]]
    rows = make_shipments(
        *({"shipper_id": s, "billing_name": name} for s, name in chain + star)
    )
    data_dir = write_tables(tmp_path, shipments=rows)
    assert collect_sorted_rows(
        jobs.shipper_account_groups(spark, data_dir)
    ) == sort_rows(expected_groups(data_dir))


def test_suggests_closest_known_name_by_edit_distance(spark, any_dir):
    suggestions = jobs.suggest_place_names(spark, any_dir)
    assert collect_sorted_rows(suggestions) == sort_rows(expected_suggestions(any_dir))


def test_fuzzy_matching_finds_all_matches_among_short_similar_names(spark, tmp_path):
    rng = Random(2)

    def random_name():
        frequencies = [4, 4, 1, 2, 1, 1, 1]
        return "".join(rng.choices("abB🌸ß" + SPACES, frequencies, k=rng.randrange(10)))

    data_dir = write_tables(
        tmp_path,
        lane_rates=[make_lane(random_name(), random_name(), []) for _ in range(25)],
        shipments=make_shipments(
            *({"origin": random_name(), "dest": random_name()} for _ in range(600))
        ),
    )
    suggestions = jobs.suggest_place_names(spark, data_dir)
    assert collect_sorted_rows(suggestions) == sort_rows(expected_suggestions(data_dir))


def test_place_correction_impact_matches_pricing_of_manually_corrected_extract(
    spark, any_dir, tmp_path
):
    suggestions = expected_suggestions(any_dir)
    corrections = {
        (column, name): best_match
        for column, name, _, best_match, _ in suggestions
        if best_match
    }
    corrected = [
        row
        | {
            column: corrections.get((column, row[column]), row[column])
            for column in ("origin", "dest")
        }
        for row in read_rows(any_dir, "shipments")
    ]
    lookup_names = ("region_map", "volume_tiers", "lane_rates")
    lookups = {name: read_rows(any_dir, name) for name in lookup_names}
    corrected_dir = write_tables(tmp_path, shipments=corrected, **lookups)
    charges_sql = expand_placeholders(
        "SELECT pricing_region, count(*) AS charged, sum(amount) AS amount"
        " FROM {{priced_rows}} WHERE base_charge IS NOT NULL GROUP BY pricing_region"
    )
    impact = jobs.mended_places_impact(spark, any_dir)
    for scenario, data_dir in (("before", any_dir), ("after", corrected_dir)):
        columns = ("pricing_region", f"rows_{scenario}", f"amount_{scenario}")
        actual = collect_sorted_rows(impact.filter(f"rows_{scenario} > 0"), *columns)
        assert actual == collect_sorted_rows(run_sql(data_dir, charges_sql))
