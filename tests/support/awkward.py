"""Generate random ledger tables with frequent edge cases that the schemas allow.

All values, including identifiers and malformed strings, are synthetic. They are sampled from
short lists to produce key collisions, tied amounts and dates on business rule boundaries.
"""

from datetime import date, timedelta
from itertools import product
from random import Random

from ledgerclose.sources.schemas import AMOUNT_COLUMNS

KNOWN_COMPANIES = ["0480", "1000", "1100", "a/b=c", "Ω", "idle"]
COMPANIES = [*KNOWN_COMPANIES[:-1], "1000", "1000", "9990", ""]
KNOWN_ACCOUNTS = "110000 113010 121010 121020 299999 339010 412010 61 690000 7".split()
ACCOUNTS = [*KNOWN_ACCOUNTS * 3, " 412010", ""]
KNOWN_GROUPS = ["Assets", "Liabilities", "Equity", "Revenue", "Expenses"]
GROUPS = [*KNOWN_GROUPS * 2, "Unassigned", "revenue", None]
CURRENCIES = ["INR", "INR", "USD", "EUR", "THB"]
SIDES = ["S", "H"] * 6 + ["s", "", None]
YEARS = [2021, 2023, 2024, 2024, 2025, 2025, 2025, 2025, 2026]
AMOUNTS = [
    *"0 0.01 0.1 0.4 0.5 1.5 2.5 99.99 100 100 100.02 -100 -0.03 12345.67".split(),
    None,
]
HUGE_AMOUNTS = ["9999999999999999.99", "-1234567890123456.78"]
QUANTITIES = ["0", "0.001", "1", "3", "7.5", "-2", None]
BOUNDARY_DATES = "2024-02-29 2024-03-31 2025-03-25 2025-03-31 2026-03-25 2026-03-31 2026-04-03".split()
TEXTS = [
    *(None, "", " ", "rent", " RENT ", 'rent, "March"'),
    *(
        "two\nlines",
        "two\r\nlines",
        "ends\r",
        "back\\slash\\",
        '"',
        '""',
        "#note",
        "\\N",
        "null",
    ),
    *("café 💶", "﻿marked", "nul\x00inside", "tab\there"),
]
REFERENCES = [
    None,
    "",
    "--",
    "IC-1",
    " ic 1 ",
    "ic/2",
    "IC2",
    "straße3",
    "STRAE3",
    "ı4",
]
ENTRY_DATES = [
    *(
        None,
        "",
        "31-Mar-2026",
        "31-Mar-2026",
        " 31-MAR-2026 ",
        "01-apr-2025",
        "1-Mar-2026",
    ),
    *(
        "31-Feb-2026",
        "29-Feb-2024",
        "31-March-2026",
        "31-Mar-26",
        "31-Mar-2026\n",
        "\t31-Mar-2026",
    ),
    *("2026-03-31", "31-Mar-0000", "10-Oct-1582", "01-Jan-0001"),
]


def generate_edge_case_tables(seed: int) -> dict[str, list[dict]]:
    factory = _RandomRowFactory(seed)
    headers, lines = factory.journal()
    return {
        "companies": [factory.company(code) for code in KNOWN_COMPANIES],
        "accounts": [
            factory.account(*key) for key in product(["A", "B"], KNOWN_ACCOUNTS)
        ],
        "exchange_rates": factory.rates(),
        "parties": [factory.party(index) for index in range(30)],
        "journal_headers": factory.with_repeats(headers),
        "journal_lines": factory.with_repeats(lines),
        "period_balances": factory.with_repeats(
            [factory.balance() for _ in range(400)]
        ),
        "subledger_items": [factory.item(item_id) for item_id in range(600)],
        "goods_movements": factory.with_repeats(
            [factory.movement() for _ in range(200)]
        ),
        "supplier_invoices": [factory.invoice(index) for index in range(200)],
        "closing_entries": [factory.entry(entry_id) for entry_id in range(120)],
        "fixed_assets": [
            factory.asset(*key) for key in product(range(70), ["01", "15", "20"])
        ],
    }


class _RandomRowFactory(Random):
    def row(self, **choices):
        return {name: self.choice(values) for name, values in choices.items()}

    def amount(self):
        return self.choice(HUGE_AMOUNTS if self.random() < 0.005 else AMOUNTS)

    def day(self, null_probability=0.0):
        if self.random() < null_probability:
            return None
        offset_days = self.choice(
            [-91, -90, -61, -60, -31, -30, -1, 0, 0, 1, self.randint(-400, 60)]
        )
        return date.fromisoformat(self.choice(BOUNDARY_DATES)) + timedelta(offset_days)

    def moment(self):
        return f"{self.day()} {self.choice(['00:00', '00:00', '02:30', '23:59:59.999999'])}"

    def some(self, make_element, max_length):
        """Generate an array value that may be null, be empty or contain nulls."""
        if self.random() < 0.08:
            return None
        return [
            make_element() if self.random() > 0.03 else None
            for _ in range(self.randint(0, max_length))
        ]

    def with_repeats(self, rows):
        rows_with_duplicates = rows + self.choices(rows, k=len(rows) // 8)
        self.shuffle(rows_with_duplicates)
        return rows_with_duplicates

    def company(self, code):
        def make_period():
            lock_timestamps = [None, self.moment(), self.moment()]
            return self.row(
                fiscal_year=YEARS,
                period=[1, 9, 10, 11, 12, 12, 13, None],
                locked_at=lock_timestamps,
            )

        return {
            "company": code,
            "period_control": self.some(make_period, 60),
        } | self.row(
            currency=CURRENCIES,
            chart=["EMPTY"] if code == "idle" else ["A", "B"],
            parent_company=[*COMPANIES, None],
            payment_tolerance=[None, "0.01", "0.50", "-1"],
        )

    def account(self, chart, code):
        texts = self.some(
            lambda: self.row(language=["E", "E", "D", None], account_name=TEXTS), 3
        )
        return {"chart": chart, "account": code, "texts": texts} | self.row(
            account_type=["D", "K", "D", "K", "M", "S", "", None],
            statement_group=GROUPS,
            parent_account=[*ACCOUNTS, None],
            is_cash=[True, False, None],
            balance_limit=AMOUNTS,
        )

    def rates(self):
        currency_pairs = [
            ("USD", "INR"),
            ("EUR", "INR"),
            ("INR", "USD"),
            ("EUR", "USD"),
            ("INR", "INR"),
        ]
        rate_values = ["0.005", "0.999999", "1", "1.02", "83.123457", "0", "-1.5"]
        return [
            {"from_currency": source, "to_currency": target, "rate_date": rate_date}
            | self.row(rate=rate_values)
            for source, target in currency_pairs
            for rate_date in sorted({self.day() for _ in range(self.randint(1, 12))})
        ]

    def party(self, index):
        identifiers = [
            *REFERENCES[:3],
            *(f"{self.choice(['x-', 'X '])}{n}" for n in range(35)),
        ]
        return {"party": f"P{index}"} | self.row(
            party_type="DK",
            party_name=TEXTS,
            country=["IN", "DE", None],
            tax_number=identifiers,
            bank_account=identifiers,
        )

    def document(self):
        numbers = [0, 1, 2, 3, 5, 9_999, 10_000, 10_002, 30_000, 99_999_999]
        codes = [
            *(f"01{number:08d}" for number in numbers),
            "0200000000",
            "0100000004\n",
            "Ω1",
            "",
        ]
        return self.row(company=COMPANIES, document=codes, fiscal_year=YEARS)

    def journal(self):
        headers, lines = [], []
        unique_keys = {
            tuple(key.values()): key for key in (self.document() for _ in range(700))
        }
        for key in unique_keys.values():
            if self.random() > 0.08:
                headers.append(key | self.header())
            if self.random() < 0.4:
                shared_amount = {"local_amount": self.amount()}
                lines += [
                    key | self.line(n) | shared_amount | {"side": "SH"[n - 1]}
                    for n in (1, 2)
                ]
            else:
                line_numbers = self.choice(
                    [[], [1], [1, 2, 3], [1, 3], [0, 2], [1, 2, 3, 4, 10]]
                )
                lines += [key | self.line(line_no) for line_no in line_numbers]
        return headers, lines

    def header(self):
        return {"posting_date": self.day(), "entered_at": self.moment()} | self.row(
            special_period=[None, None, None, 0, 12, 13, 16, 17],
            doc_type=["DR", "KR"] * 3 + ["SA", "AA", "dr", None],
            doc_currency=[*CURRENCIES, None],
            external_ref=REFERENCES,
            entered_by=["U1", "u1", "", None],
        )

    def line(self, line_no):
        amounts = {"local_amount": self.amount(), "doc_amount": self.amount()}
        return (
            {"line_no": line_no, "service_start": self.day(0.6)}
            | amounts
            | self.row(
                account=[*ACCOUNTS, None],
                partner=[*COMPANIES, None, None],
                side=SIDES,
                line_text=TEXTS,
                business_area=["MILL", "", None],
                cost_center=["CC1", "CC2", "", None],
                tax_code=["V0", "V5", "V1", "A0", "A5", "A1", "v5", " ", "", None],
                service_months=[
                    None,
                    -1,
                    0,
                    1,
                    3,
                    7,
                    7,
                    1201,
                    1200 if line_no == 10 else 12,
                ],
            )
        )

    def balance(self):
        amounts = {
            name: self.amount() for name in AMOUNT_COLUMNS if self.random() < 0.4
        }
        return amounts | self.row(
            company=COMPANIES,
            account=ACCOUNTS,
            fiscal_year=YEARS,
            record_type="000012",
            cost_center=["CC1", "CC2", "", None],
        )

    def item(self, item_id):
        dates = {
            "posting_date": self.day(),
            "due_date": self.day(0.1),
            "cleared_on": self.day(0.6),
        }
        amounts = {"local_amount": self.amount(), "doc_amount": self.amount()}
        referenced_ids = [None] * 4 + [
            item_id - 1,
            item_id - 1,
            item_id + 1,
            self.randrange(650),
            item_id,
        ]
        return (
            {"item_id": item_id}
            | self.document()
            | dates
            | amounts
            | self.row(
                party_type="DDDKKX",
                party=["P1", "P1", "P2", f"P{self.randrange(33)}", ""],
                side=SIDES,
                doc_currency=[*CURRENCIES, None],
                cites_item=referenced_ids,
            )
        )

    def order_line(self):
        order = self.row(
            po=["PO1", "PO1", "PO2", "", None],
            po_line=[10, 10, 20, None],
            quantity=QUANTITIES,
        )
        return order | {"amount": self.amount()}

    def movement(self):
        fields = self.row(company=COMPANIES, movement_doc=["M1", "M2"], side=SIDES)
        return fields | self.order_line() | {"posting_date": self.day()}

    def invoice(self, index):
        key = {"invoice": str(index // 2), "fiscal_year": 2024 + index % 2}
        fields = {
            "posting_date": self.day(),
            "invoice_lines": self.some(self.order_line, 2),
        }
        if index % 3 == 0:
            fields["invoice_lines"] = [self.order_line() | {"amount": "100"}]
        return (
            key
            | fields
            | self.row(
                company=COMPANIES[1:],
                party=["V1", "V1", "", None],
                external_ref=REFERENCES,
            )
        )

    def entry(self, entry_id):
        def make_posting():
            amounts = {"debit": self.amount(), "credit": self.amount()}
            return amounts | self.row(account=[*ACCOUNTS, None], account_name=TEXTS)

        postings = self.some(make_posting, 3)
        if entry_id % 2:
            first_posting = make_posting()
            postings = [
                first_posting,
                make_posting()
                | {"debit": first_posting["credit"], "credit": first_posting["debit"]},
            ]
        return {"entry_id": entry_id, "postings": postings} | self.row(
            company=COMPANIES,
            fiscal_year=YEARS,
            step=[1, -2, 1234],
            description=TEXTS,
            entry_date=ENTRY_DATES,
        )

    def asset(self, index, area):
        key = {"company": COMPANIES[index % 3], "asset": str(index), "area": area}
        dates = {"start_date": self.day(0.05), "retired_on": self.day(0.6)}
        return (
            key
            | dates
            | {"cost": self.choice([*AMOUNTS, *HUGE_AMOUNTS])}
            | self.row(
                asset_class=["PLANT", None],
                cost_center=["CC1", "", None],
                dep_method=["LINR", "DEGR"] * 4 + ["linr", None],
                life_months=[
                    None,
                    0,
                    1,
                    2,
                    3,
                    13,
                    13,
                    36,
                    36,
                    1201,
                    1200 if index < 4 else 25,
                ],
                monthly_rate_bp=[None, -1, 0, 1, 277, 277, 2500, 9999, 10_000, 10_001],
            )
        )
