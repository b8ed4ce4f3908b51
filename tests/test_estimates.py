"""Test sketches, samples and heatmap tiles against exact results."""

import collections
import struct
import zlib

import numpy as np
import pytest

from roadbeat import schemas
from roadbeat.operators.heat import (
    count_alerts_per_pixel,
    render_heat_tiles,
    compute_smoothed_heat,
)
from roadbeat.operators.hotspots import sample_map_points
from roadbeat.plans import estimates
from roadbeat.sources.dataset import read_table
from roadbeat.sources.table import MicroBatch
from roadbeat.streaming.heavy_cells import HeavyCells
from tests.comparing import assert_frames_equal, run_sql
from tests.frames import make_df
from tests.odd_data import make_stored_alert

VALID_OBSERVATIONS_SQL = (
    "(FROM observations WHERE type IS NOT NULL AND abs(lat) <= 90 AND abs(lng) <= 180)"
)


def query_rows_by_key(data_dir, query, num_key_columns):
    """Run a query and map the first `num_key_columns` values of each row to the remaining values."""
    rows = [tuple(row.values()) for row in run_sql(data_dir, query).to_pylist()]
    return {row[:num_key_columns]: row[num_key_columns:] for row in rows}


def is_count_within_tolerance(estimate, exact):
    return estimate >= 1 and abs(estimate - exact) <= max(3, 0.05 * exact)


def is_approx_quantile(value, values, quantile):
    """Return whether `value` occurs in the sorted `values` within 0.2% rank error of `quantile`."""
    min_rank = np.searchsorted(values, value, "left") + 1
    max_rank = np.searchsorted(values, value, "right")
    target_rank = quantile * len(values)
    tolerance = 0.002 * len(values) + 1
    return (
        min_rank <= max_rank
        and min_rank - tolerance <= target_rank <= max_rank + tolerance
    )


def test_approx_distinct_alerts_at_every_grouping_level(spark, data_dir):
    expected = query_rows_by_key(
        data_dir,
        f"SELECT ['city_type', 'city', 'type', 'all'][grouping(city, type) + 1], city, type, count(*), "
        f"count(DISTINCT (city, type, lat, lng)) FROM {VALID_OBSERVATIONS_SQL} GROUP BY CUBE (city, type)",
        3,
    )
    rows = estimates.approx_distinct_alerts(spark, str(data_dir)).collect()
    assert {row[:3]: row.observations for row in rows} == {
        key: values[0] for key, values in expected.items()
    }
    assert all(
        is_count_within_tolerance(row.approx_alerts, expected[row[:3]][1])
        for row in rows
    )


def test_approx_distinct_alerts_over_rolling_weeks(spark, data_dir):
    expected = query_rows_by_key(
        data_dir,
        "WITH o AS (SELECT DISTINCT city, type, lat, lng, make_timestamp(seen_at * 1000000)::DATE AS day "
        f"FROM {VALID_OBSERVATIONS_SQL}) "
        "SELECT city, type, w.day, count(DISTINCT o.day), count(DISTINCT (lat, lng)) "
        "FROM (SELECT DISTINCT city, type, day FROM o) w JOIN o USING (city, type) "
        "WHERE w.day - o.day BETWEEN 0 AND 6 GROUP BY ALL",
        3,
    )
    rows = estimates.approx_weekly_alerts(spark, str(data_dir)).collect()
    assert {row[:3]: row.active_days for row in rows} == {
        key: values[0] for key, values in expected.items()
    }
    assert all(
        is_count_within_tolerance(row.approx_alerts, expected[row[:3]][1])
        for row in rows
    )


def test_approx_vote_quantiles(spark, data_dir):
    expected = query_rows_by_key(
        data_dir,
        "SELECT city, type, list_sort(list(numofthumbsup)) FROM observations "
        "WHERE type IS NOT NULL AND numofthumbsup IS NOT NULL GROUP BY ALL",
        2,
    )
    rows = estimates.approx_vote_quantiles(spark, str(data_dir)).collect()
    assert len(rows) == len(expected)
    for row in rows:
        (votes,) = expected[row[:2]]
        assert (row.observations, row.max_votes) == (len(votes), votes[-1])
        assert is_approx_quantile(row.p50, votes, 0.5)
        assert is_approx_quantile(row.p90, votes, 0.9) and is_approx_quantile(
            row.p99, votes, 0.99
        )


def test_approx_map_extent(spark, data_dir):
    expected = query_rows_by_key(
        data_dir,
        "SELECT city, list_sort(list(lat)), list_sort(list(lng)) FROM observations "
        "WHERE abs(lat) <= 90 AND abs(lng) <= 180 GROUP BY ALL",
        1,
    )
    rows = estimates.approx_map_extent(spark, str(data_dir)).collect()
    assert len(rows) == len(expected)
    for row in rows:
        lats, lngs = expected[row[:1]]
        assert row.observations == len(lats)
        assert is_approx_quantile(row.south, lats, 0.02) and is_approx_quantile(
            row.north, lats, 0.98
        )
        assert is_approx_quantile(row.west, lngs, 0.02) and is_approx_quantile(
            row.east, lngs, 0.98
        )


def assert_heavy_hitter_cells(rows, counts, min_share):
    total = sum(counts.values())
    assert (
        {row[:2] for row in rows}
        >= {cell for cell, count in counts.items() if count >= min_share * total}
        != set()
    )
    for row in rows:
        assert (
            counts[row[:2]] >= min_share / 2 * total and row.total_observations == total
        )
        assert abs(row.approx_observations - counts[row[:2]]) <= min_share / 2 * total


def test_approx_heavy_hitter_cells(spark, data_dir):
    expected = query_rows_by_key(
        data_dir,
        f"SELECT floor(256 * lat), floor(256 * lng), count(*) FROM {VALID_OBSERVATIONS_SQL} GROUP BY ALL",
        2,
    )
    rows = estimates.approx_heavy_cells(spark, str(data_dir)).collect()
    assert_heavy_hitter_cells(
        rows, {cell: count for cell, (count,) in expected.items()}, 0.002
    )


def test_heavy_hitter_state_stays_bounded_across_restarts_and_replays(spark, tmp_path):
    cells = np.minimum(np.random.default_rng(1).zipf(1.3, size=(4, 1500)), 20000)
    for batch_id in (0, 1, 1, 2, 3):
        job = HeavyCells(spark, str(tmp_path), min_share=0.05)
        rows = [
            ("a", 0, "JAM", "", cell / 256, 0.0, 0) for cell in cells[batch_id].tolist()
        ]
        job.process(
            make_df(spark, schemas.OBSERVATIONS, rows), MicroBatch("test", batch_id)
        )
        assert job.summary.read().count() <= 80
    assert_heavy_hitter_cells(
        job.result().collect(),
        collections.Counter((cell, 0) for cell in cells.ravel().tolist()),
        0.05,
    )


def test_sample_is_uniform_weighted_and_independent_of_row_order(spark):
    large_stratum = [
        make_stored_alert("a", "JAM", 40 + n / 10**4, -74 - n % 97 / 100, 20 * n)
        for n in range(3000)
    ]
    small_stratum = [
        make_stored_alert("b", "JAM", 40.0 + n, -74.0, n) for n in range(5)
    ]
    invalid_rows = [
        make_stored_alert("b", None, 40.0, -74.0, 0),
        make_stored_alert("b", "JAM", 91.0, -74.0, 0),
    ]
    rows = [*large_stratum, *small_stratum, *invalid_rows]
    sample = sample_map_points(make_df(spark, schemas.STORED_ALERTS, rows))

    assert_frames_equal(
        sample,
        sample_map_points(
            make_df(spark, schemas.STORED_ALERTS, rows[::-1]).repartition(3)
        ),
    )
    sampled_rows = sample.collect()
    assert collections.Counter(
        (row.city, row.population, row.weight) for row in set(sampled_rows)
    ) == {
        ("a", 3000, 15.0): 200,
        ("b", 5, 1.0): 5,
    }
    normalised_times = np.sort(
        [row.time_stamp / 60000 for row in sampled_rows if row.city == "a"]
    )
    assert np.abs(normalised_times - np.arange(200) / 200).max() < 0.15


def read_png(data):
    """Validate the structure of a PNG tile and return its palette indexes."""
    assert data[:8] == b"\x89PNG\r\n\x1a\n"
    chunks, offset = {}, 8
    while offset < len(data):
        (length,) = struct.unpack_from(">I", data, offset)
        chunk = bytes(data[offset + 4 : offset + 8 + length])
        assert struct.unpack_from(">I", data, offset + 8 + length) == (
            zlib.crc32(chunk),
        )
        chunks[chunk[:4]] = chunk[4:]
        offset += length + 12
    assert (
        list(chunks) == [b"IHDR", b"PLTE", b"tRNS", b"IDAT", b"IEND"]
        and chunks[b"tRNS"][0] == 0
    )
    return np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8).reshape(256, 257)[
        :, 1:
    ]


def test_tiles_match_smoothed_heat_across_tile_boundaries(spark, odd_dir):
    alerts = read_table(spark, str(odd_dir), "stored_alerts")
    rows = render_heat_tiles(alerts).collect()
    tiles = {
        (row.city, row.type, row.tile_x, row.tile_y): (read_png(row.png), row.peak_heat)
        for row in rows
    }

    assert sum(row.alerts for row in rows) == sum(
        row.alerts for row in count_alerts_per_pixel(alerts).collect()
    )
    # Tiles wrap at the antimeridian, so sum the heat from both sides.
    heat_by_pixel = collections.Counter()
    for pixel in compute_smoothed_heat(count_alerts_per_pixel(alerts)).collect():
        heat_by_pixel[
            pixel.city, pixel.type, pixel.pixel_x % 2**21, pixel.pixel_y
        ] += pixel.heat
    for (city, type_, x, y), heat in heat_by_pixel.items():
        intensities, peak_heat = tiles[city, type_, x // 256, y // 256]
        intensity = int(intensities[y % 256, x % 256])
        assert intensity > 0 and intensity == pytest.approx(
            255 * min(1, heat / peak_heat) ** 0.5, abs=1.01
        )
