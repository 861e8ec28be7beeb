"""Test contract volumes against brute-force counts and holder mapping on small examples."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest

from parcelmill.plans.contracts import holders, volume
from tests.helpers import rows

REFERENCE_DATE = date(2024, 5, 1)


def number(day):
    return int(f"{day:%Y%m%d}")


@pytest.mark.parametrize("crowd", [1, 4, 1000])
def test_counts_parcels_once_per_contract_for_any_pooling_threshold(frame, crowd):
    rng = random.Random(4)

    def random_date():
        return REFERENCE_DATE + timedelta(rng.randrange(-31, 31))

    scans = [
        (f"P{rng.randrange(150)}", random_date(), rng.randint(1, 4)) for _ in range(600)
    ]
    periods = [
        (
            f"RV{rng.randrange(15)}",
            rng.choice([1, 1, 1, 2, 2, 3]),
            random_date(),
            random_date(),
        )
        for _ in range(80)
    ]
    scans_by_contract_month = defaultdict(list)
    for code, day, customer in scans:
        contracts = {
            contract
            for contract, holder, start, end in periods
            if holder == customer and start <= day <= end
        }
        for contract in contracts or [None]:
            scans_by_contract_month[contract, number(day) // 100].append(
                (code, customer)
            )

    volume_df = volume.contract_parcel_volume(
        frame(
            "parcel_scans",
            *[(code, day, 1, customer, "01", "01") for code, day, customer in scans],
        ),
        frame(
            "framework_contracts",
            *[
                (contract, f"{holder:010}0101", None, number(start), number(end))
                for contract, holder, start, end in periods
            ],
        ),
        crowd,
    )
    assert {row[:2]: row[2:] for row in rows(volume_df)} == {
        key: tuple(len(set(values)) for values in zip(*pairs))
        for key, pairs in scans_by_contract_month.items()
    }


def test_rekey_fans_out_per_holder_not_per_contract_row(frame):
    account_rows = [(account, "old", "mine") for account in "abc"]
    accounts = frame(
        "abrnr string, ekpnr string, pl string", *account_rows, (None, "old")
    )
    contracts = frame(
        "account_contracts",
        *[("a", "x", "K", "H1", "RV", price_list) for price_list in ("L1", "L2")],
        *[("b", "x", "K", "H2"), ("b", "x", "K", None), (None, "x", "K", "H3")],
    )
    assert rows(holders.rekey_to_holder(accounts, contracts)) == [
        (None, None, None, None),
        ("a", "H1", "mine", "a"),
        ("b", "H2", "mine", "b"),
        ("b", "b", "mine", "b"),
        ("c", "c", "mine", "c"),
    ]


def test_empty_codes_and_codes_of_different_types_do_not_link_customers(frame):
    networks = holders.build_customer_networks(
        frame("account_contracts", ("b", None, None, "a"), ("e", None, None, "")),
        frame(
            "customer_groups",
            *[(customer, None, None, None, "X") for customer in "bc"],
            *[(customer, None, None, None, "") for customer in "ef"],
        ),
        frame(
            "framework_contracts",
            ("X", "d", None, 0, 99991231),
            ("X", "a", None, 0, 20240430),
        ),
        REFERENCE_DATE,
    )
    assert rows(networks) == [
        *[(c, "a", 3) for c in "abc"],
        *[(c, c, 1) for c in "def"],
    ]
