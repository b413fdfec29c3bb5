"""Build small ledger datasets for tests. Row builders supply defaults that tests can override."""

from datetime import date, datetime
from decimal import Decimal
from functools import cache
from pathlib import Path
from uuid import uuid4

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgerclose.sources.schemas import SCHEMAS

CASH = "113010"
RECEIVABLES = "121010"
PAYABLES = "211010"
RETAINED = "339010"
SALES = "412010"
SERVICES = "613010"


def company(code="1000", **overrides):
    periods = [{"fiscal_year": 2025, "period": period} for period in range(1, 13)]
    return {
        "company": code,
        "currency": "INR",
        "chart": "HOME",
        "period_control": periods,
    } | overrides


def account(code, group, **overrides):
    texts = [{"language": "E", "account_name": f"Account {code}"}]
    defaults = {"chart": "HOME", "account_type": "S", "texts": texts}
    return {"account": code, "statement_group": group} | defaults | overrides


def balance(account_code, **overrides):
    defaults = {"company": "1000", "fiscal_year": 2025, "record_type": "0"}
    return {"account": account_code} | defaults | overrides


def header(doc_number, posting_date="2025-06-15", **overrides):
    defaults = {
        "doc_type": "SA",
        "doc_currency": "INR",
        "entered_at": f"{posting_date} 10:00",
    }
    return (
        _document_key(doc_number)
        | {"posting_date": posting_date}
        | defaults
        | overrides
    )


def line(doc_number, line_no, account_code, side, amount, **overrides):
    posting = {
        "account": account_code,
        "side": side,
        "local_amount": amount,
        "doc_amount": amount,
    }
    return _document_key(doc_number) | {"line_no": line_no} | posting | overrides


def balanced_lines(doc_number, debit_account, credit_account, amount, **overrides):
    """Return the debit and credit lines of a balanced journal document."""
    return [
        line(doc_number, 1, debit_account, "S", amount, **overrides),
        line(doc_number, 2, credit_account, "H", amount, **overrides),
    ]


def item(item_id, side, amount, posting_date="2025-06-15", **overrides):
    defaults = {
        "party_type": "D",
        "party": "C1",
        "doc_currency": "INR",
        "doc_amount": amount,
    }
    dates = {"posting_date": posting_date, "due_date": posting_date}
    fields = {"item_id": item_id, "side": side, "local_amount": amount}
    return _document_key(item_id) | fields | dates | defaults | overrides


def movement(amount, quantity=1, posting_date="2025-06-15", **overrides):
    defaults = {
        "company": "1000",
        "po": "PO1",
        "po_line": 10,
        "movement_doc": "M1",
        "side": "S",
    }
    return (
        {"amount": amount, "quantity": quantity, "posting_date": posting_date}
        | defaults
        | overrides
    )


def invoice(invoice_number, *amounts, po="PO1", quantity=1, **overrides):
    lines = [
        {"po": po, "po_line": 10, "quantity": quantity, "amount": amount}
        for amount in amounts
    ]
    defaults = {
        "fiscal_year": 2025,
        "company": "1000",
        "posting_date": "2025-06-20",
        "party": "V1",
    }
    return {"invoice": invoice_number, "invoice_lines": lines} | defaults | overrides


def entry(entry_id, *postings, **overrides):
    """Build a closing entry from ``(account, debit, credit)`` tuples."""
    posting_structs = [
        dict(zip(("account", "debit", "credit"), posting)) for posting in postings
    ]
    defaults = {
        "company": "1000",
        "fiscal_year": 2025,
        "step": 1,
        "entry_date": "31-Mar-2026",
    }
    return {"entry_id": entry_id, "postings": posting_structs} | defaults | overrides


def asset(code, cost, life_months, start_date="2026-01-10", **overrides):
    fields = {
        "asset": code,
        "cost": cost,
        "life_months": life_months,
        "start_date": start_date,
    }
    return fields | {"company": "1000", "area": "01", "dep_method": "LINR"} | overrides


def rate(rate_date, value, from_currency="USD", to_currency="INR"):
    currencies = {"from_currency": from_currency, "to_currency": to_currency}
    return currencies | {"rate_date": rate_date, "rate": value}


CHART_OF_ACCOUNTS = [
    account(CASH, "Assets", is_cash=True),
    account(RECEIVABLES, "Assets", account_type="D"),
    account(PAYABLES, "Liabilities", account_type="K"),
    account(RETAINED, "Equity"),
    account(SALES, "Revenue"),
    account(SERVICES, "Expenses"),
]


def write_books(data_dir: Path, **tables) -> str:
    """Write all tables. Omitted ones are empty, except for a default company and its accounts."""
    rows_by_table = {"companies": [company()], "accounts": CHART_OF_ACCOUNTS} | tables
    append_rows(data_dir, **({table: [] for table in SCHEMAS} | rows_by_table))
    return str(data_dir)


def append_rows(data_dir: Path | str, **tables) -> None:
    """Append rows to each given table as one new Parquet file."""
    for table, rows in tables.items():
        schema = _arrow_schema(table)
        table_dir = Path(data_dir, f"{table}.parquet")
        table_dir.mkdir(parents=True, exist_ok=True)
        typed_rows = [_coerce_value(row, pa.struct(schema)) for row in rows]
        # Write, then rename atomically so a running monitor never reads a partial file.
        pq.write_table(
            pa.Table.from_pylist(typed_rows, schema), table_dir / "_incoming"
        )
        (table_dir / "_incoming").rename(table_dir / f"{uuid4().hex}.parquet")


def _document_key(doc_number):
    return {
        "company": "1000",
        "document": f"{100_000_000 + doc_number:010d}",
        "fiscal_year": 2025,
    }


@cache
def _arrow_schema(table):
    return to_arrow_schema(StructType.fromDDL(SCHEMAS[table]))


def _coerce_value(value, data_type):
    """Coerce a value to its Arrow type so tests can use numeric amounts and string dates/times."""
    if value is None:
        return None
    if pa.types.is_struct(data_type):
        return {
            name: _coerce_value(field_value, data_type.field(name).type)
            for name, field_value in value.items()
        }
    if pa.types.is_list(data_type):
        return [_coerce_value(element, data_type.value_type) for element in value]
    if pa.types.is_decimal(data_type):
        return Decimal(str(value))
    if pa.types.is_date(data_type):
        return date.fromisoformat(str(value))
    if pa.types.is_timestamp(data_type):
        return datetime.fromisoformat(str(value))
    return value
