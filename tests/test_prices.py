"""Tests for price conditions, price file ingestion and price list updates."""

from datetime import date
from decimal import Decimal

import pytest

from parcelmill import PARCEL
from parcelmill.plans.prices import conditions, extract, jobs
from parcelmill.sources.delimited import read_lines
from tests.helpers import rows

CUSTOMER_ID = "5000000001"
JAN, MAR, APR, JUN, SEP, DEC = (date(2024, month, 1) for month in (1, 3, 4, 6, 9, 12))


def make_price_condition_row(suffix, price_list, *validity_dates):
    return (
        f"{CUSTOMER_ID}01{suffix}",
        CUSTOMER_ID,
        "01",
        suffix,
        price_list,
        None,
        *validity_dates,
    )


def contracts(**calculations):
    return [
        (f"{CUSTOMER_ID}01{suffix}", CUSTOMER_ID, calculation_id)
        for calculation_id, suffixes in calculations.items()
        for suffix in suffixes
    ]


@pytest.mark.parametrize(
    ("price_list", "left", "right", "expected"),
    [
        ("L1", (JAN, None), (MAR, SEP), ("L1", JAN, SEP)),
        ("ZZ", (APR, None), (MAR, SEP), ("", APR, None)),
        ("ZZ", (JAN, JUN), (MAR, SEP), ("", MAR, SEP)),
        (None, (MAR, DEC), (MAR, SEP), ("", MAR, SEP)),
        ("l1", (JAN, JUN), (None, SEP), ("", JAN, SEP)),
    ],
)
def test_resolves_two_validity_periods_into_one(
    frame, price_list, left, right, expected
):
    df = frame(
        "price_conditions", make_price_condition_row("01", price_list, *left, *right)
    )
    resolved_df = conditions.resolve_validity(df, frame("account_lists"), PARCEL)
    assert rows(resolved_df, "pl", "gueltig_ab", "gueltig_bis") == [expected]


def test_calculation_combines_fields_from_multiple_accounts(run_over):
    run = run_over(
        price_conditions=[
            make_price_condition_row("01", "ZZ"),
            *[
                make_price_condition_row("02", "L1", JAN, DEC),
                make_price_condition_row("02", "IA", MAR, APR),
            ],
            *[
                make_price_condition_row("03", "L1", JUN, SEP),
                make_price_condition_row("04", "L1", JAN, DEC),
            ],
        ],
        account_contracts=contracts(K=["01", "02", "03", "04"]),
        account_lists=[(f"{CUSTOMER_ID}0104", CUSTOMER_ID, "small")],
    )
    assert rows(jobs.current_price_list(run)) == [
        (CUSTOMER_ID, "K", f"{CUSTOMER_ID}0101", MAR, SEP, "")
    ]
    assert run.store.read("reports/small_parcel_conditions").first().removed_listed == 1
    assert run.target.count(jobs.PRICE_LIST_TABLE) == 1


def test_every_record_is_either_loaded_or_quarantined(run_over):
    # Synthetic data; every record except the first is deliberately malformed.
    malformed = ["1;1;1;;;", "0;1;1;x", "1;1;1;1,5;x", "1;1;1;;30.02.2024"]
    records = [" 42 ;1;2;1.234,50;29.02.2024", *malformed]
    raw_lines = [
        "note",
        "",
        "Auftr.geb.;Verf.;Teiln.;Betrag;Gueltig_ab_l",
        *records,
        "",
    ]
    run = run_over(
        price_extract_lines=[("f.csv", *line) for line in enumerate(raw_lines, start=1)]
    )
    lines_df = run.sources["price_extract_lines"]
    assert rows(
        jobs.load_price_files(run, lines_df), "abrnr", "betrag", "gueltig_ab_l"
    ) == [("00000000420102", Decimal("1234.50"), date(2024, 2, 29))]
    assert rows(run.store.read("rejected_price_records")) == [
        ("f.csv", 5, "too_many_fields", records[1]),
        ("f.csv", 6, "bad_key", records[2]),
        ("f.csv", 7, "bad_amount", records[3]),
        ("f.csv", 8, "bad_date", records[4]),
    ]
    assert rows(extract.build_file_audit(lines_df)) == [("f.csv", 5, 1, 1, 1, 1, 1)]


def test_reads_price_files_from_folder(run_over, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox" / "f.txt").write_text("a\nb\nPL;Auftr.geb.\n L1;007\n1;2;3\n")
    run = run_over()
    records_df = jobs.read_price_files(
        run, read_lines(run.spark, str(tmp_path / "inbox"))
    )
    assert rows(records_df, "file_name", "ekpnr", "pl", "rv_nr") == [
        ("f.txt", "007", " L1", None)
    ]
    assert rows(run.store.read("overlong_price_records")) == [("f.txt", 5, "1;2;3")]


@pytest.mark.parametrize("published_before_stop", [False, True])
def test_changes_are_published_exactly_once_after_interruption(
    run_over, frame, monkeypatch, published_before_stop
):
    existing = [
        make_price_condition_row("01", "L1", JAN),
        make_price_condition_row("02", "L1", JAN),
    ]
    contract_rows = contracts(A=["01"], B=["02"], C=["03"])
    run = run_over(price_conditions=existing, account_contracts=contract_rows)
    run.save(jobs.PRICE_LIST_TABLE, jobs.build_price_list(run))
    incoming = [
        make_price_condition_row("02", "IA", MAR),
        make_price_condition_row("03", "L1", MAR),
    ]
    new_df = frame("price_conditions", *existing, *incoming)

    def failing_append(*args, original_append=run.target.append):
        if published_before_stop:
            original_append(*args)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(run.target, "append", failing_append)
        jobs.update_price_list(run, new_df)
    for _ in range(2):
        assert rows(jobs.update_price_list(run, new_df)) == []
    assert rows(
        run.target.read(jobs.CHANGES_TABLE), "kalknr", "pl", "pl_old", "outcome"
    ) == [
        ("B", "IA", "L1", "updated"),
        ("C", "L1", None, "inserted"),
    ]
    assert rows(run.store.read(jobs.PRICE_LIST_TABLE)) == rows(
        jobs.build_price_list(run, new_df)
    )
