"""Tables made of boundary cases. The broken messages and lines are made up for the tests."""

from __future__ import annotations

import random
from datetime import date, datetime, timedelta

from paytide.catalog.feed import HEADER
from paytide.exports import archive
from tests.builders import (
    ABSENT,
    DAY,
    anomaly,
    at,
    export_lines,
    lines,
    log,
    payment,
    payment_json,
    phone,
    product,
    quote,
    rate_json,
    stats_row,
)

# Falls in the daylight saving gap, so it does not exist in the test session's time zone.
DST_GAP_TIME = datetime(2024, 3, 10, 2, 30)
LARGEST_AMOUNT = "9999999999999.99"
EDGE_CASE_STRINGS = [
    'a,"b"',
    " padded ",
    "back\\slash",
    "two\nlines",
    "cr\r\nlf",
    "#hash",
    "é☀😀",
    "",
]


def build_edge_case_tables() -> dict[str, list[dict]]:
    tables = {
        "payments": _payments(),
        "anomalies": _anomalies(),
        "fx_rates": _quotes(),
        "products": _products(),
        "daily_stats": [
            stats_row(date(2023, 12, 28)),
            stats_row(date(2024, 1, 2), total_amount=1000),
            stats_row(date(2024, 1, 14), n_payments=None, total_amount=None),
            stats_row(DAY, created_at=None, mean_rate="0.000001"),
        ],
        "payment_messages": _payment_messages(),
        "rate_messages": _rate_messages(),
        "catalog_lines": _catalog_lines(),
        "payment_export_lines": _export_lines(),
        "payment_imports": _payment_imports(),
        "rate_imports": _rate_imports(),
        "payment_reviews": _reviews(),
        "erasure_requests": [
            {
                "request_id": index,
                "client_id": client_id,
                "requested_at": at(hours=-index),
            }
            for index, client_id in enumerate(
                ["c1", "c1", "busy", "stranger", None, ""]
            )
        ],
    }
    for rows in tables.values():
        random.Random(7).shuffle(rows)
    return tables


def _payments() -> list[dict]:
    epsilon = timedelta(microseconds=1)
    offsets = [timedelta(minutes=minutes) for minutes in (0, 0, 2, 4, 30, 60, 24 * 60)]
    timestamps = [
        at(hours=-30) + offset + delta
        for offset in offsets
        for delta in (0 * epsilon, epsilon)
    ]
    statuses = ["SUCCESS", "FAILED", "SUCCESS"]
    hot_key_rows = [
        payment(
            f"busy-{index:02d}",
            client_id="busy",
            txn_ts=txn_ts,
            status=statuses[index % 3],
        )
        for index, txn_ts in enumerate(timestamps + timestamps[1:])
    ]
    amounts = [
        "0.01",
        "0.02",
        "0.02",
        "0.03",
        "0.04",
        "0.05",
        "0.06",
        "0.07",
        "0.08",
        9,
        9,
        -4,
    ]
    small_amount_rows = [
        payment(
            f"odd-{index}",
            client_id="odd",
            amount=amount,
            txn_ts=at(days=-3),
            created_at=at(days=-3, seconds=index - 2),
        )
        for index, amount in enumerate(amounts)
    ]
    shared_phone_rows = [
        payment(
            f"chain-{link}-{end}",
            client_id=f"k{link * 5 % 12}",
            phone=phone(100 + link + end),
        )
        for link in range(12)
        for end in (0, 1)
    ]
    threshold_amounts = [
        100_000,
        "100000.01",
        500_000,
        "500000.01",
        1_000_000,
        "1000000.01",
    ]
    threshold_rows = [
        payment(
            f"edge-{index}",
            amount=amount,
            status="FAILED",
            method="ORANGE_MONEY",
            phone="unknown",
        )
        for index, amount in enumerate(threshold_amounts)
    ]
    special_string_rows = [
        payment(
            text + str(index),
            client_id=text,
            product_id=text,
            method=text,
            phone=text,
            status=text,
        )
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    nullable_columns = [
        "currency",
        "phone",
        "country",
        "status",
        "client_id",
        "product_id",
        "created_at",
    ]
    return [
        *hot_key_rows,
        *small_amount_rows,
        *shared_phone_rows,
        *threshold_rows,
        *special_string_rows,
        *(payment(f"null-{column}", **{column: None}) for column in nullable_columns),
        *(
            payment(
                f"nobody-{n}",
                client_id=None,
                status=statuses[n % 2],
                txn_ts=at(seconds=n),
            )
            for n in range(6)
        ),
        payment("largest", amount=LARGEST_AMOUNT, client_id="odd", product_id="dear"),
        payment("smallest", amount="-" + LARGEST_AMOUNT, country="sn", currency="xof"),
        payment("half", amount="-0.50", txn_ts=at(days=-5), product_id="P1"),
        payment("oldest", txn_ts=at(days=-13), created_at=at(), product_id="fresh"),
        payment("midnight", txn_ts=at(hours=-12), phone=phone(1) + "\n"),
        payment(
            "before-midnight", txn_ts=at(hours=-12) - epsilon, created_at=at(hours=-12)
        ),
        payment("tomorrow", txn_ts=at(hours=12), product_id="bare"),
        payment("stored"),
        payment("stored-otherwise"),
    ]


def _anomalies() -> list[dict]:
    nullable_columns = [
        "description",
        "amount",
        "method",
        "country",
        "detected_at",
        "severity",
        "resolved",
    ]
    return [
        *(anomaly("edge-3") for _ in range(9)),
        *(anomaly("orphan", **{column: None}) for column in nullable_columns),
        *(
            anomaly("busy-00", description=text, anomaly_type=text, resolved=True)
            for text in EDGE_CASE_STRINGS
        ),
        anomaly("edge-3", anomaly_type="PAYS_BLOQUE", amount=1, severity="LOW"),
        anomaly("edge-5", severity="HIGH", resolved=True, detected_at=at(days=3)),
        anomaly("chain-0-0", severity="CRITICAL", detected_at=at(microseconds=120)),
        anomaly("chain-7-0", severity="CRITICAL", resolved=None),
        anomaly(" padded 1", severity="CRITICAL"),
    ]


def _quotes() -> list[dict]:
    return [
        quote("0.001600", at(hours=-30)),
        quote("0.001600", at(hours=-30)),
        quote("0.001601", at(hours=-29)),
        quote(0, at(hours=-28, microseconds=1)),
        quote("0.001665", source=None),
        quote("0.001670", source="z"),
        quote("0.001660", source="a"),
        quote("9999.999999", at(hours=1), quote="EUR"),
        quote("0.5", at(hours=2), base="xof"),
        quote("-0.000001", at(days=-4), base=None),
        quote("-0.000002", at(days=-4), quote="EUR"),
    ]


def _products() -> list[dict]:
    return [
        product("p1"),
        product("p2", price_xof=7501, stock=-2),
        product("twin", category="kitchen", stock=2_147_483_647),
        product("twin2", category="kitchen", stock=2_147_483_647, price_usd=None),
        product("dear", category="Été", price_xof=LARGEST_AMOUNT, stock=None),
        product(
            "bare",
            category=None,
            stock=None,
            supplier=None,
            added_on=None,
            updated_at=None,
        ),
    ]


def _catalog_lines() -> list[dict]:
    first_day_lines = lines(
        DAY,
        HEADER,
        "p1,Kettle,Kitchen,7500,5,Depot,2024-01-01",
        'bare,Kettle,"",7500.004,,,2024-01-01',
        "p2,Kettle,,1,,,",
        "",
        "new,First,Toys,10,1,Depot,",
        "new,Second,Toys,-10.005,-1,Depot,2024-01-02",
        "new,Broken,Toys,ten,1,Depot,2024-01-03",
        HEADER,
        '#q," 14"" pan, \\ """,null,12500,"0","""",2024-02-29',
        'open,"Never closed,1,1,1,Depot,2024-01-01',
        'stray,14" pan,Toys,1,1,Depot,2024-01-01',
        "short,Kettle,Toys,1",
        "long,Kettle,Toys,1,1,Depot,2024-01-01,",
        ",Kettle,Toys,1,1,Depot,2024-01-01",
        "exponent,Kettle,Toys,1e3,1,Depot,2024-01-01",
        "padded,Kettle,Toys, 1,1,Depot,2024-01-01",
        "overflow,Kettle,Toys,9999999999999.995,1,Depot,2024-01-01",
        "stock,Kettle,Toys,1,2147483648,Depot,2024-01-01",
        "date,Kettle,Toys,1,1,Depot,2023-02-29",
        f"full,{'😀' * 255},Toys,1,1,Depot,2024-01-01",
        f"over,{'😀' * 256},Toys,1,1,Depot,2024-01-01",
        " ",
    )
    return [
        *first_day_lines,
        *lines(
            date(2024, 1, 16),
            "p1,Kettle,Kitchen,8000,5,Depot,",
            "fresh,Pot,Kitchen,5500,1,Depot,",
        ),
        *lines(date(2024, 1, 17), HEADER, ""),
        *lines(
            date(2024, 1, 19),
            "p1,Kettle,Kitchen,7500,5,Depot,",
            "fresh,Pot,Kitchen,5500,1,Depot,",
        ),
    ]


def _export_lines() -> list[dict]:
    def make_line(
        txn_id: str, amount: str = "1000", txn_ts: str = "2024-01-15 12:00:00"
    ) -> str:
        return f"{txn_id},{amount},XOF,WAVE,SN,{txn_ts},SUCCESS,c1,p1"

    current_day_lines = export_lines(
        DAY,
        archive.HEADER,
        "",
        make_line("stored", "999.995", "2024-01-15T12:00:00.000"),
        make_line('"stored"'),
        make_line("stored-otherwise") + "\r",
        make_line("null-country").replace("SN", '""'),
        make_line("oldest", "7", "2024-01-02 12:00:00"),
        make_line('"a ""b"", c"', "-0.005"),
        make_line("cut")[:-4],
        make_line('"open'),
        make_line("x" * 101),
        make_line(""),
        *(
            make_line("mended", amount)
            for amount in ("1e3", ".5", "5.", " 5", "9" * 14, "5")
        ),
        *(
            make_line("late", txn_ts=txn_ts)
            for txn_ts in ("2024-02-30 12:00:00", "2024-01-15")
        ),
    )
    earliest_day_lines = export_lines(
        date(2024, 1, 2), make_line("oldest", txn_ts="2024-01-02 12:00:00")
    )
    return [
        *current_day_lines,
        *earliest_day_lines,
        *export_lines(date(2024, 1, 3), archive.HEADER),
    ]


def _payment_messages() -> list[dict]:
    initial_messages = log(
        payment_json("replayed", montant=1),
        payment_json("mended", montant=700_000, devise=ABSENT),
        start=datetime(2024, 1, 16, 23, 59, 59),
    )
    malformed_messages = log(
        None,
        "",
        "null",
        payment_json("cut")[:-9],
        payment_json("single").replace('"', "'"),
        f"[{payment_json('listed')}]",
        payment_json("trailing") + " x",
        payment_json("nan", montant=float("nan")),
        payment_json(None, montant=2e6),
        payment_json("quoted", montant="600000"),
        payment_json("huge", montant=2.5e13, statut="FAILED", pays="ELSEWHERE"),
        payment_json("impossible", timestamp_transaction="2024-02-30T10:00:00"),
        payment_json("nested", montant=ABSENT, extra={"montant": 9e6}),
        start=datetime(2024, 1, 17, 1),
        first_offset=100,
    )
    well_formed_messages = log(
        payment_json("replayed", montant=2, statut="FAILED"),
        payment_json("mended", montant=700_000),
        payment_json("stored"),
        payment_json("stored-otherwise", pays=None),
        payment_json(
            12345, montant=500_000.004, statut=None, devise=None, client_id=True
        ),
        payment_json("tie-even", montant=500_000.5, client_id=ABSENT),
        payment_json("tie-odd", montant=500_001.5, numero_telephone="77 00"),
        payment_json("half-up", montant=1.005, methode_paiement="wave"),
        payment_json("negative", montant=-1.005),
        *(payment_json("flood", montant=amount) for amount in (5, 5, 6, 5, 7, 5)),
        start=datetime(2024, 1, 17, 2, 59, 50),
        first_offset=200,
    )
    # Minutes after noon, in arrival order. Late events complete bursts and merge session windows.
    event_minutes = [
        0,
        120,
        60,
        200,
        1,
        2,
        30,
        4.5,
        90,
        5,
        0,
        -30,
        -60.5,
        169.5,
        9,
        1440,
        1441,
        170,
    ]
    late_messages = [
        message
        for index, minute in enumerate(event_minutes)
        for message in log(
            payment_json(
                f"late-{index}",
                at(minutes=minute),
                client_id="busy",
                statut=["SUCCESS", "FAILED"][index % 2],
            ),
            payment_json("flood" if index % 5 < 2 else "late-0", at(days=-2)),
            start=datetime(2024, 1, 17, 3, 30) + timedelta(minutes=40 * index),
            first_offset=300 + 2 * index,
        )
    ]
    dst_gap_messages = log(
        payment_json("spring", DST_GAP_TIME - timedelta(hours=1)),
        start=DST_GAP_TIME,
        first_offset=900,
    )
    return [
        *initial_messages,
        *malformed_messages,
        *well_formed_messages,
        *late_messages,
        *dst_gap_messages,
    ]


def _rate_messages() -> list[dict]:
    initial_messages = log(
        rate_json(0.0016),
        '{"taux": 0.0017}',
        rate_json("0.0015245", devise_cible="EUR"),
        rate_json(-1, devise_source=None, source=None),
        rate_json(1, timestamp=None),
        rate_json(None),
        rate_json("n/a"),
        rate_json(True),
        rate_json(9999.9999995),
        rate_json(1, timestamp="noon"),
        rate_json(1, devise_source="FCFA"),
        "{",
        None,
    )
    late_messages = log(
        rate_json(0.0018),
        rate_json(0.0018),
        rate_json(0, at(minutes=90)),
        rate_json(0.0014, at(hours=-1), devise_cible="EUR"),
        rate_json(0.0012, at(hours=-24, minutes=-30)),
        start=datetime(2024, 3, 11),
        first_offset=100,
    )
    return initial_messages + late_messages


def _payment_imports() -> list[dict]:
    loads = [
        [payment("i1", amount=1.005), payment("i2", amount=-2.675)],
        [payment("i3"), payment("stored")],
        [payment("i3"), payment("i4")],
        [payment("i5")] * 5,
        [
            payment("i6", amount=float("nan")),
            payment("i7", amount=float("inf")),
            payment("i8"),
        ],
        [
            payment(None),
            payment(None),
            payment("i1", amount=1e13),
            payment("i9", country="LONG"),
        ],
        [payment("I1", currency=None, amount=9999999999999.99)],
    ]
    return [
        row | {"load_id": load_id} for load_id, rows in enumerate(loads) for row in rows
    ]


def _rate_imports() -> list[dict]:
    loads = [
        [quote(0.0016645)] * 5,
        [quote(1.0), quote(10_000.0)],
        [quote(None)],
        [quote(1.0, None)],
    ]
    return [
        row | {"load_id": load_id} for load_id, rows in enumerate(loads) for row in rows
    ]


def _reviews() -> list[dict]:
    reviews = [
        ("edge-3", True, 0),
        ("edge-3", False, 0),
        ("edge-3", None, 1),
        ("edge-5", True, 0),
        ("edge-5", False, 1),
        ("busy-01", True, 0),
        ("busy-01", True, 0),
        ("orphan", True, 0),
    ]
    return [
        {
            "transaction_id": transaction_id,
            "is_fraud": is_fraud,
            "reviewed_at": at(hours=hours),
        }
        for transaction_id, is_fraud, hours in reviews
    ]
