"""Schemas and key columns of all input tables.

Codes are strings to preserve leading zeros. Timestamps use ``timestamp_ntz``, so results do not
depend on the session time zone.
"""

PERIOD_COLUMNS = [f"p{period:02d}" for period in range(1, 13)]
AMOUNT_COLUMNS = ["opening", *PERIOD_COLUMNS]

# Journal rows with the same key are duplicate deliveries of one row.
DOCUMENT_KEY = ["company", "document", "fiscal_year"]
LINE_KEY = [*DOCUMENT_KEY, "line_no"]

SCHEMAS = {
    "companies": """
        company string, company_name string, country string, currency string, chart string,
        parent_company string, payment_tolerance decimal(18,2),
        period_control array<struct<fiscal_year: int, period: int, locked_at: timestamp_ntz>>
    """,
    "accounts": """
        chart string, account string, account_type string, statement_group string,
        parent_account string, is_cash boolean, balance_limit decimal(18,2),
        texts array<struct<language: string, account_name: string>>
    """,
    "exchange_rates": """
        from_currency string, to_currency string, rate_date date, rate decimal(18,6)
    """,
    "parties": """
        party string, party_type string, party_name string, country string,
        tax_number string, bank_account string
    """,
    "journal_headers": """
        company string, document string, fiscal_year int, posting_date date, special_period int,
        doc_type string, doc_currency string, external_ref string,
        entered_at timestamp_ntz, entered_by string
    """,
    "journal_lines": """
        company string, document string, fiscal_year int, line_no int, account string,
        partner string, side string, local_amount decimal(18,2), doc_amount decimal(18,2),
        business_area string, cost_center string, tax_code string,
        service_start date, service_months int, line_text string
    """,
    "period_balances": f"""
        company string, account string, fiscal_year int, record_type string, cost_center string,
        {", ".join(f"{name} decimal(18,2)" for name in AMOUNT_COLUMNS)}
    """,
    "subledger_items": """
        item_id bigint, company string, party_type string, party string, document string,
        fiscal_year int, posting_date date, due_date date, side string,
        doc_amount decimal(18,2), doc_currency string, local_amount decimal(18,2),
        cites_item bigint, cleared_on date
    """,
    "statement_items": """
        item_id bigint, company string, party_type string, party string, posting_date date,
        side string, local_amount decimal(18,2), cites_item bigint, cleared_on date
    """,
    "goods_movements": """
        company string, po string, po_line int, movement_doc string, posting_date date,
        quantity decimal(18,3), amount decimal(18,2), side string
    """,
    "supplier_invoices": """
        invoice string, fiscal_year int, company string, posting_date date, party string,
        external_ref string,
        invoice_lines array<struct<
            po: string, po_line: int, quantity: decimal(18,3), amount: decimal(18,2)>>
    """,
    "closing_entries": """
        entry_id bigint, company string, fiscal_year int, step int, description string,
        entry_date string,
        postings array<struct<
            account: string, account_name: string, debit: decimal(18,2), credit: decimal(18,2)>>
    """,
    "fixed_assets": """
        company string, asset string, area string, asset_class string, cost_center string,
        dep_method string, start_date date, life_months int, monthly_rate_bp int,
        cost decimal(18,2), retired_on date
    """,
}
