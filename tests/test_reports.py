"""Test reports without reference SQL against brute-force results or error bounds."""

import math
from collections import defaultdict

from rentloom.reports import distributions, duplicates, queries
from rentloom.reports.scopes import filter_market_listings
from rentloom.sources.tables import read_table
from tests.comparing import run_sql
from tests.rows import collect_by_key, cleaned, frame, link


def compute_expected_groups(rows: list) -> dict[int, tuple[int, int, int]]:
    def get_match_keys(row) -> list[tuple]:
        keys = [(row.lien,), (row.ville, row.prix, row.surface_m2, row.titre)]
        return [key for key in keys if None not in key]

    rows_by_key = defaultdict(list)
    for row in rows:
        for key in get_match_keys(row):
            rows_by_key[key].append(row)
    groups = {}
    for start in rows:
        members, stack = set(), [] if start.row_id in groups else [start]
        while stack:
            members.add(row := stack.pop())
            stack += [
                other
                for key in get_match_keys(row)
                for other in rows_by_key.pop(key, [])
            ]
        ids, links = {row.row_id for row in members}, {row.lien for row in members} - {
            None
        }
        groups |= {row_id: (min(ids), len(ids), len(links)) for row_id in ids}
    return groups


def test_repost_groups_match_connected_components(spark, sample_data):
    # One listing that alternately changes its link and its price, plus rows with null match keys.
    steps = range(1, 60)
    chain = [
        cleaned(-n, lien=link(n // 2), prix=1e3 + (n + 1) // 2, titre="") for n in steps
    ]
    singletons = [cleaned(-100 - n, lien=None, titre=None) for n in range(2)]
    snapshots = read_table(spark, sample_data, "silver_annonces")
    snapshots = snapshots.unionByName(
        frame(spark, "silver_annonces", chain + singletons)
    )
    actual = collect_by_key(
        duplicates.group_reposts(snapshots),
        "row_id",
        "group_id",
        "group_rows",
        "group_liens",
    )
    assert actual == compute_expected_groups(snapshots.collect())
    assert (actual[-1], actual[-100]) == ((-59, 59, 30), (-100, 1, 0))


def test_approx_quantiles_are_within_rank_error(spark, sample_data):
    prices = defaultdict(list)
    for row in filter_market_listings(
        read_table(spark, sample_data, "clean_annonces")
    ).collect():
        prices[row.ville].append(row.prix)
    actual = collect_by_key(queries.approx_city_quantiles(spark, sample_data), "ville")
    assert actual.keys() == prices.keys() - {None}
    for city, (_, count, *estimates) in actual.items():
        values = sorted(prices[city])
        assert count == len(values)
        for quantile, estimate in zip((0.01, 0.25, 0.5, 0.75, 0.99), estimates):
            min_rank = max(1, math.floor((quantile - 0.001) * count - 1))
            max_rank = min(count, math.ceil((quantile + 0.001) * count + 1))
            assert values[min_rank - 1] <= estimate <= values[max_rank - 1]


def test_approx_distinct_link_counts_are_within_five_percent(spark, sample_data):
    exact_counts = run_sql(
        """SELECT period, count(*) AS row_count, count(lien) AS with_lien, count(DISTINCT lien) AS n
           FROM (SELECT lien, unnest([day, day[:7], 'all']) AS period
                 FROM (SELECT lien, loaded_at::DATE::VARCHAR AS day FROM raw_annonces))
           GROUP BY period""",
        sample_data,
    ).to_pylist()
    actual = collect_by_key(
        queries.approx_distinct_listings(spark, sample_data), "period"
    )
    assert len(actual) == len(exact_counts)
    for expected in exact_counts:
        row = actual[expected["period"]]
        assert (row.row_count, row.with_lien) == (
            expected["row_count"],
            expected["with_lien"],
        )
        assert abs(row.distinct_liens - expected["n"]) <= max(2, 0.05 * expected["n"])


def test_distributions_handle_constant_and_all_null_columns(spark):
    df = spark.range(3).selectExpr(
        "7D AS flat", "double(null) AS void", "double(id) AS x"
    )
    bins = distributions.histograms(df, {"flat": 2, "void": 2})
    assert sorted(map(tuple, bins.collect())) == [
        ("flat", 1, 6.5, 7, 0),
        ("flat", 2, 7, 7.5, 3),
    ]
    cells = distributions.hexagonal_density(df, "x", "flat")
    assert collect_by_key(cells, "cell_x", "centre_x", "centre_y") == {
        0: (0, 7),
        40: (1, 7),
        80: (2, 7),
    }
    profile = distributions.describe(df, ["flat", "void"])
    assert collect_by_key(profile, "field", "value_count", "skew") == {
        "flat": (3, 0),
        "void": (0, None),
    }
