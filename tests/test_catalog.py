"""Reading, pricing and merging catalogue files. The broken lines are made up for the tests."""

from __future__ import annotations

import csv
import io
from datetime import date
from decimal import Decimal

import numpy
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from paytide.catalog import feed, history, merge, pricing
from paytide.runtime import materialize, session_settings
from paytide.schemas import CATALOG_LINES, FX_RATES, MONEY, PRODUCTS
from paytide.sources.warehouse import Warehouse, read_table
from tests.builders import DAY, make_df, lines, product
from tests.compare import (
    assert_same_rows,
    run_reference_sql,
    collect_rows,
    collect_values,
)

CSV_LINES_BY_REJECT_REASON = {
    None: [
        "a,b,,1,,,",
        '"a","b","","-1.5","-0","",""',
        "a,b,c,007,-2147483648,d,2024-02-29",
    ],
    "bad_shape": [
        " ",
        "a,b,c,1,1,d",
        "a,b,c,1,1,d,,",
        'a,"b,c,1,1,d,',
        'a,b"c,c,1,1,d,',
        'a,"b" ,c,1,1,d,',
    ],
    "missing_field": [",b,c,x,1,d,", 'a,"",c,1,1,d,', "a,b,c,,1,d,", ",,,,,,"],
    "bad_price": [
        f"a,b,c,{price},x,d,"
        for price in ("1e3", "+1", " 1", '"1,5"', "-", "10000000000000")
    ],
    "bad_stock": [
        f"a,b,c,1,{stock},d,x" for stock in ("1.0", "1 ", "2147483648", "none")
    ],
    "bad_date": [
        f"a,b,c,1,1,d,{day}"
        for day in ("2023-02-29", "2024-1-5", "05/01/2024", "2024-01-05 ")
    ],
    "too_long": [f"{'a' * 101},b,c,1,1,d,", 'a,"' + '""' * 50_000 + '",c,1,1,d,'],
}

CSV_TEXT_STRATEGY = st.text(alphabet=" ,\"\\#'\t\x00\uffffaé😀", max_size=6)


def parsed(spark, *texts: str):
    return feed.parse_lines(make_df(spark, CATALOG_LINES, lines(DAY, *texts)))


def test_reports_first_validation_error_per_record(spark):
    expected = [
        (text, reason)
        for reason, texts in CSV_LINES_BY_REJECT_REASON.items()
        for text in texts
    ]
    result_df = parsed(spark, *(text for text, _ in expected))
    assert collect_values(result_df, "line_text", "reason") == expected


def test_headers_and_empty_lines_are_not_records(spark):
    assert (
        collect_values(parsed(spark, feed.HEADER, ""), "is_record", "reason")
        == [(False, None)] * 2
    )


@settings(max_examples=5, deadline=None, database=None)
@given(
    st.lists(
        st.tuples(CSV_TEXT_STRATEGY.filter(bool), CSV_TEXT_STRATEGY, st.booleans()),
        min_size=60,
        max_size=100,
    )
)
def test_csv_writer_output_round_trips(spark, records):
    def to_csv_line(text: str, optional_text: str, quote_all: bool) -> str:
        output = io.StringIO()
        quoting = csv.QUOTE_ALL if quote_all else csv.QUOTE_MINIMAL
        csv.writer(output, quoting=quoting, lineterminator="").writerow(
            [text, text, optional_text, 1, 1, optional_text, ""]
        )
        return output.getvalue()

    valid_df = feed.filter_valid_records(
        parsed(spark, *(to_csv_line(*record) for record in records))
    )
    expected = [
        (text, text, optional_text or None, optional_text or None)
        for text, optional_text, _ in records
    ]
    assert (
        collect_values(valid_df, "product_id", "name", "category", "supplier")
        == expected
    )


def test_usd_prices_use_floating_point_rounding(spark):
    rate = pricing.get_pricing_rate(make_df(spark, FX_RATES, []))
    prices_df = spark.range(0, 1_000_000, 250).select(
        F.col("id").cast(MONEY).alias("price_xof")
    )
    usd_by_xof = dict(
        collect_values(
            pricing.with_usd_price(prices_df, rate), "price_xof", "price_usd"
        )
    )
    assert [str(usd_by_xof[xof]) for xof in (5_500, 7_500, 12_500)] == [
        "9.18",
        "12.52",
        "20.88",
    ]
    assert all(
        float(usd) == numpy.round(float(xof) * 0.00167, 2)
        for xof, usd in usd_by_xof.items()
    )


def test_usd_price_is_null_on_overflow(spark):
    high_price_df = make_df(spark, PRODUCTS, [product("p", price_xof=5 * 10**12)])
    assert collect_values(
        pricing.with_usd_price(high_price_df, Decimal(2)), "price_usd"
    ) == [None]


def test_preserves_line_order_across_splits_of_crlf_file_with_bom(spark, tmp_path):
    records = [
        f"p,Version {n},Toys,{n},1,Depot,{date.fromordinal(730_000 + n)}"
        for n in range(500)
    ]
    path = tmp_path / "catalogue.csv"
    path.write_bytes("\r\n".join([feed.HEADER, *records]).encode("utf-8-sig"))
    with session_settings(spark, {"spark.sql.files.maxPartitionBytes": "1500"}):
        parsed_df = feed.parse_lines(feed.read_file(spark, str(path), DAY))
        assert parsed_df.select("line_id.block").distinct().count() > 10
        assert parsed_df.filter("reason IS NOT NULL").isEmpty()
        priced_df = pricing.with_usd_price(
            feed.filter_valid_records(parsed_df), Decimal(1)
        )
        merged_df = merge.merge_records(
            make_df(spark, PRODUCTS, []), priced_df, merge.scheduled_run_time()
        )
        assert collect_values(merged_df, "name", "added_on") == [
            ("Version 499", date.fromordinal(730_000))
        ]


@pytest.mark.usefixtures("as_if_large")
def test_inbox_validation_matches_direct_parsing_regardless_of_file_boundaries(
    spark, tmp_path
):
    texts = [f"\ufeffp{n},Pot,,1,,,2024-01-01" + "\r" * (n % 3) for n in range(30)]
    input_df = make_df(spark, CATALOG_LINES, lines(DAY, *texts))
    feed.write_inbox_files(input_df, f"{tmp_path}/inbox")
    direct_rows, inbox_rows = (
        collect_values(
            feed.parse_lines(df).filter("is_record").sort("line_id"),
            "line_text",
            "reason",
        )
        for df in (input_df, feed.read_inbox(spark, f"{tmp_path}/inbox"))
    )
    assert (
        inbox_rows
        == direct_rows
        == [(text, "bad_date" if "\r" in text else None) for text in texts]
    )


def test_missing_and_undated_files_raise_errors(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        feed.read_file(spark, str(tmp_path / "absent.csv"), DAY)
    (tmp_path / "loose.csv").write_text(feed.HEADER)
    with pytest.raises(ValueError):
        feed.read_inbox(spark, str(tmp_path))


def test_backfill_matches_incremental_merges(spark, awkward):
    valid_df = feed.filter_valid_records(
        feed.parse_lines(read_table(spark, awkward, CATALOG_LINES))
    )
    priced_df = materialize(pricing.with_usd_price(valid_df, Decimal("0.002")))
    products_df = read_table(spark, awkward, PRODUCTS)
    backfilled_df = merge.merge_records(
        products_df, priced_df, merge.scheduled_run_time()
    )
    for day in sorted(set(collect_values(priced_df, "feed_date"))):
        products_df = merge.merge_records(
            products_df,
            priced_df.filter(F.col("feed_date") == day),
            merge.scheduled_run_time(),
        )
    assert_same_rows(collect_rows(backfilled_df), collect_rows(products_df))


def test_version_history_updates_are_incremental_and_idempotent(
    spark, awkward, tmp_path
):
    valid_df = feed.filter_valid_records(
        feed.parse_lines(read_table(spark, awkward, CATALOG_LINES))
    )
    warehouse = Warehouse(spark, str(tmp_path), awkward)
    for days in ([15, 16], [16, 19], [15]):
        history.record_versions(
            warehouse, valid_df.filter(F.day("feed_date").isin(days))
        )
    expected = run_reference_sql(awkward, "catalog_version_history")
    assert_same_rows(collect_rows(warehouse.read(history.PRODUCT_VERSIONS)), expected)
