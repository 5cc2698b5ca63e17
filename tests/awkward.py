"""Generate small test tables in which nearly every row is an edge case.

All data is synthetic, and many lines are deliberately corrupt. Keys and dates have low cardinality,
so ties, overlaps and duplicates are common. One hot key accounts for a third of the rows.
"""

import random
from datetime import date, datetime, time, timedelta
from pathlib import Path

from pyspark.sql.types import StructType

from orderlake import schemas
from orderlake.schemas import DOUBLE, STRING, LONG, make_fields
from tests.build import HEADER, write_table

NAN, INFINITY = float("nan"), float("inf")

EDGE_CASE_KEYS = [None, "", "  ", "\t"]
EDGE_CASE_AMOUNTS = [
    None,
    NAN,
    INFINITY,
    -INFINITY,
    0.0,
    -0.0,
    0.004,
    1.005,
    -1.005,
    2.675,
    1e9 + 0.005,
]
EDGE_CASE_STATUSES = [
    None,
    "",
    " ",
    " completed ",
    "COMPLETED\t",
    "COMPLETED\u00a0",
    "annulé",
    "Pending",
]
REGIONS = [None, "NORTH", "NORTH", "SOUTH", "FORÊT", "FORE\u0302T", "Ａ", "\U0001f30d"]
EDGE_CASE_TIMESTAMPS = [
    None,
    datetime(1970, 1, 1),
    datetime(9999, 12, 31),
    datetime(2026, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 3, 9, 2, 30),
    datetime(2025, 3, 31, 23, 59, 59, 999999),
    datetime(2025, 4, 1),
]
AMOUNT_STRINGS = [
    "",
    "NaN",
    "-4.5",
    "1.005",
    "12d",
    "Infinity",
    "0x1p3",
    "n/a",
    "$3",
    "1,50",
    "7",
]
DATE_STRINGS = [
    "",
    "2025-03-09 02:30:00",
    "2025-02-30 10:00:00",
    "2025-04-01 24:00:00",
    "2025-4-1 10:00:00",
    "2025-04-01T10:00:00",
    "2025-04-01 10:00:00.5",
    "2025-04-01",
]
HEADERS = [
    *[HEADER] * 5,
    HEADER.upper(),
    None,
    "",
    f" {HEADER}",
    f"{HEADER},sales_channel",
    f"{HEADER},order_id",
    f"{HEADER},",
    "region,ORDER_AMOUNT,note,order_id,note,order_date",
    "customer_id,region",
]
OPEN_END_DATE = date(9999, 12, 31)
HISTORY_DATES = [
    date(2021, 6, 1),
    date(2022, 1, 1),
    date(2023, 1, 31),
    date(2023, 2, 1),
    date(2023, 2, 2),
    *(date(2025, 3, day) for day in (1, 9, 15, 16, 31)),
    date(2025, 8, 1),
    date(2025, 8, 2),
]


def write_edge_case_tables(output_dir: Path, seed: int = 7, size: int = 600) -> str:
    """Write all tables to `output_dir`. Tables that scale with `size` are empty when it is 0."""
    generator = _EdgeCaseGenerator(seed)
    unchanged_fields = [
        f for f in schemas.BRONZE_ORDERS if f.name not in ("product_id", "order_amount")
    ]
    evolved_fields = make_fields(
        order_amount=STRING,
        sales_channel=STRING,
        discount_amount=DOUBLE,
        delivery_note=STRING,
    )
    files = generator.files()
    tables = {
        "bronze_orders": (
            generator.many(generator.bronze_row, size),
            schemas.BRONZE_ORDERS,
        ),
        "bronze_orders_v2": (
            generator.many(generator.changed_row, size // 3),
            StructType(unchanged_fields + evolved_fields),
        ),
        "silver_orders": (
            generator.many(generator.silver_row, size * 2),
            schemas.SILVER_ORDERS,
        ),
        "dim_customer": (
            generator.many(generator.version, size // 3),
            schemas.CUSTOMER_DIMENSION,
        ),
        "customer_updates": (
            generator.many(generator.update, size // 2),
            schemas.CUSTOMER_UPDATES,
        ),
        "amount_reviews": (
            [generator.review(n) for n in range(size // 3)],
            schemas.AMOUNT_REVIEWS,
        ),
        "landing_files": (files, schemas.LANDING_FILES),
        "landing_lines": (
            [generator.line(n, files) for n in range(size)],
            schemas.LANDING_LINES,
        ),
        "quality_rules": (
            [generator.rule(n) for n in range(40)],
            schemas.QUALITY_RULES,
        ),
        "customer_snapshot": (
            generator.many(generator.listing, size // 12),
            schemas.CUSTOMER_SNAPSHOT,
        ),
    }
    for name, keys in (
        ("orders", ["o_orderkey"]),
        ("customer", ["c_custkey"]),
        ("events", ["event_id"]),
        ("lineitem", ["l_orderkey", "l_linenumber"]),
    ):
        records = [
            {key: generator.choice([None, 1, 2, 3]) for key in keys}
            for _ in range(size // 60)
        ]
        tables[name] = (records, StructType(make_fields(**dict.fromkeys(keys, LONG))))
    for name, (records, schema) in tables.items():
        write_table(output_dir, name, records, schema)
    return str(output_dir)


def _make_corrupt_line(seq: int) -> str:
    rng = random.Random(seq)
    order_date = rng.choice([*DATE_STRINGS, "31/03/2025 23:59", "31/04/2025 10:00"])
    amount = rng.choice([*AMOUNT_STRINGS, *["2.50"] * 20])
    fields = ["O1", '""', '"a ""b"";"', amount, " done", order_date, "", "surplus"]
    return rng.choice(",;").join(fields[: rng.choice([3, 7, 7, 7, 8, 8])])


class _EdgeCaseGenerator(random.Random):
    def many(self, row_factory, count: int) -> list[dict]:
        """Return `count` rows plus some duplicates, in random order."""
        records = [row_factory(seq) for seq in self.sample(range(-100, 10**6), count)]
        records += [self.choice(records[:20]) for _ in range(count // 10)]
        return self.sample(records, len(records))

    def mostly(self, default, edge_cases: list, edge_case_rate: float = 0.25):
        return self.choice(edge_cases) if self.random() < edge_case_rate else default

    def key(self, prefix: str, cardinality: int) -> str:
        return f"{prefix}{self.mostly(self.randrange(cardinality), [0], 1 / 3)}"

    def silver_row(
        self, seq: int, start_date: date = date(2025, 3, 1), days: int = 40
    ) -> dict:
        ingestion_date = start_date + timedelta(days=self.randrange(0, days, 3))
        ordered_at = datetime.combine(
            ingestion_date - timedelta(days=self.choice([0, 0, 1, 3, 6])), time(8)
        )
        ingested_at = datetime.combine(
            ingestion_date, self.choice([time(0), time(5, 59, 59, 999999), time(18)])
        )
        amount = round(self.gauss(20, 2) * self.mostly(1, [2, 10, 100, 0.1], 0.08), 2)
        return {
            "seq": seq,
            "order_id": self.key("O", 400),
            "customer_id": self.key("C", 45),
            "product_id": self.mostly(self.key("P", 14), [None, "P1\t"], 0.1),
            "order_amount": self.mostly(amount, EDGE_CASE_AMOUNTS),
            "order_status": self.mostly(
                "COMPLETED", [None, "PENDING", "CANCELLED", "HELD"], 0.4
            ),
            "order_date": self.mostly(ordered_at, EDGE_CASE_TIMESTAMPS, 0.15),
            "region": self.choice(REGIONS),
            "_source_system": self.mostly("shop", ["till", "partner", "export"], 0.2),
            "_ingestion_timestamp": ingested_at,
            "_ingestion_date": ingestion_date,
            "_source_file": f"file_{ingestion_date.day % 5}.csv",
            "_dq_amount_valid": self.random() < 0.85,
            "_silver_processed_at": ingested_at + timedelta(hours=3),
        }

    def bronze_row(self, seq: int) -> dict:
        row = self.silver_row(seq, date(2025, 4, 6), 16)
        return row | {
            "order_id": self.mostly(
                row["order_id"], [*EDGE_CASE_KEYS, " O1", "o1"], 0.1
            ),
            "customer_id": self.mostly(
                row["customer_id"], [*EDGE_CASE_KEYS, " C1 ", "c1"], 0.1
            ),
            "product_id": self.mostly(row["product_id"], ["", " P1", "P99"], 0.1),
            "order_status": self.mostly(row["order_status"], EDGE_CASE_STATUSES),
            "region": self.mostly(row["region"], ["", " north", "forêt ", "EAST"]),
            "_corrupt_record": self.mostly(None, ["", _make_corrupt_line(seq)], 0.08),
        }

    def changed_row(self, seq: int) -> dict:
        return self.bronze_row(seq) | {
            "order_amount": self.choice(
                [*AMOUNT_STRINGS, None, "  ", " 3.25 ", "4\n", "+1", "1e3"]
            ),
            "sales_channel": self.choice([None, " web"]),
            "discount_amount": self.choice([None, NAN, 1.5]),
            "delivery_note": self.choice([None, "ring twice " * 500]),
        }

    def customer(self, cardinality: int) -> dict:
        return {
            "customer_id": self.key("C", cardinality),
            "customer_name": self.mostly("Ada", [None, "", "ada", "Åsa"], 0.3),
            "city": self.choice([None, "Lund", "Lund", "Lund ", "Århus"]),
            "segment": self.choice([None, "home", "trade"]),
        }

    def version(self, _seq: int) -> dict:
        valid_to = self.mostly(self.choice(HISTORY_DATES), [OPEN_END_DATE], 0.35)
        return self.customer(40) | {
            "valid_from": self.choice(HISTORY_DATES),
            "valid_to": valid_to,
            "is_current": self.mostly(valid_to == OPEN_END_DATE, [True, False]),
            "_scd_updated_at": self.choice([None, datetime(2025, 1, 1)]),
        }

    def update(self, seq: int) -> dict:
        record = self.customer(50)
        return record | {
            "seq": seq,
            "customer_id": self.mostly(record["customer_id"], EDGE_CASE_KEYS, 0.08),
            "effective_date": self.choice(HISTORY_DATES[:-1]),
            "received_at": datetime(2025, 8, 3),
        }

    def listing(self, seq: int) -> dict:
        return self.update(seq) | {"snapshot_date": self.choice(HISTORY_DATES[-5:-3])}

    def review(self, order_number: int) -> tuple:
        day = self.choice([date(2025, 3, 31), date(2025, 4, 1)])
        return f"O{order_number}", day, self.choice([None, True, False, False])

    def files(self) -> list[tuple]:
        names = ["a b+c%20.csv", "_hidden.csv", "in/folder=1:2.csv", "forêt [1]*.csv"]
        names += [f"file_{i}.csv" for i in range(len(HEADERS) - len(names))]
        arrival_times = (
            datetime(2025, 4, 1, 23, 30) + timedelta(hours=n // 2 * 9)
            for n in range(99)
        )
        manifest = [
            (name, "shop", arrived_at, header)
            for name, arrived_at, header in zip(names, arrival_times, HEADERS)
        ]
        return [*manifest, ("no_lines.csv", "till", datetime(2025, 4, 1), HEADER)]

    def line(self, seq: int, files: list[tuple]) -> tuple:
        file_name, *_, header = self.mostly(
            self.choice(files[:-1]), [("unlisted.csv", "")], 0.02
        )
        row = self.bronze_row(seq) | {
            "order_id": self.mostly(self.key("O", 60), EDGE_CASE_KEYS, 0.1),
            "order_amount": self.mostly(f"{self.uniform(1, 99):.2f}", AMOUNT_STRINGS),
            "order_date": self.mostly("2025-04-01 10:00:00", DATE_STRINGS),
            "region": self.choice(
                [None, " north", "SOUTH, OUTER", 'the "coast"', "back\\slash"]
            ),
            "sales_channel": "web",
        }
        values = [
            row.get(column) or "" for column in (header or HEADER).lower().split(",")
        ]
        values = self.mostly(
            values, [values[:1], values[:-1], [*values, ""], [*values, "a,b"]], 0.12
        )
        quote_all = self.random() < 0.3
        fields = [
            (
                '"' + value.replace('"', '""') + '"'
                if quote_all or {",", '"'} & set(value)
                else value
            )
            for value in values
        ]
        return (
            seq,
            file_name,
            self.mostly(",".join(fields), ["", "  ", "\t", "#note", HEADER], 0.1),
        )

    def rule(self, rule_id: int) -> tuple:
        return (
            rule_id,
            self.mostly(
                "bronze_orders", ["dim_customer", "silver_orders", "Bronze_Orders"], 0.5
            ),
            self.choice(
                ["not_empty", "no_nulls", "no_duplicates", "valid_values", "NO_NULLS"]
            ),
            self.mostly(
                "customer_id", [None, "CUSTOMER_ID", "order_amount", "region"], 0.6
            ),
            self.choice([None, "CRITICAL", "WARNING", "INFO"]),
            self.choice([None, [], [None], ["C0", "NORTH", None, "C0"]]),
        )
