"""Small helpers for building test rows and comparing results."""

from __future__ import annotations

from datetime import datetime, timezone

LEDGER_SCHEMA = (
    "transaction_id string, user_id string, raw_source string, row_seq bigint, date timestamp, amount bigint, "
    "currency string, merchant string, description string, account string, country string, category string, "
    "bank_category string, imported_at timestamp"
)


def ts(text: str) -> datetime:
    """A UTC instant from 'YYYY-MM-DD' or 'YYYY-MM-DD HH:MM[:SS]'."""
    fmt = "%Y-%m-%d %H:%M:%S" if text.count(":") == 2 else "%Y-%m-%d %H:%M" if ":" in text else "%Y-%m-%d"
    return datetime.strptime(text, fmt).replace(tzinfo=timezone.utc)


def ledger_rows(spark, rows: list[dict]):
    """A stored-ledger DataFrame from partial row dicts (missing fields are filled in)."""
    out = []
    for i, r in enumerate(rows, start=1):
        out.append((
            r.get("transaction_id", f"t{i}"), r.get("user_id", "u1"), r.get("raw_source", "a.csv"),
            r.get("row_seq", i), ts(r["date"]) if r.get("date") else None, r.get("amount"),
            r.get("currency", "RUB"), r.get("merchant", ""), r.get("description", ""), r.get("account", "card_1"),
            r.get("country", "RU"), r.get("category"), r.get("bank_category"), ts(r.get("imported_at", "2026-06-01")),
        ))
    return spark.createDataFrame(out, LEDGER_SCHEMA)


def rows_of(df, *cols) -> list[tuple]:
    """Sorted tuples of the given columns (all columns when none are named)."""
    names = list(cols) or df.columns
    return sorted(tuple(r[c] for c in names) for r in df.select(*names).collect())
