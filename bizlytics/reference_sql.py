"""Reference SQL kept beside each domain's code.

Each ``<domain>/<analysis>.sql`` file states, in plain SQL over the raw tables (registered as
views under their own names), what one analysis returns.  The test suite runs these in an
independent SQL engine and compares the results with the Spark jobs.
"""

from __future__ import annotations

from importlib import resources

# Package folder of each domain and the prefix of its analysis keys.
DOMAINS = {"loyalty": "loyalty", "delivery": "delivery", "subscriptions": "subs", "weekly": "weekly"}


def reference_sql(domain: str, name: str) -> str:
    """Text of ``<domain>/<name>.sql``."""
    return resources.files(f"bizlytics.{domain}").joinpath(f"{name}.sql").read_text()


def all_reference_sql() -> dict[str, str]:
    """Every reference query keyed '<prefix>_<name>', for example 'loyalty_customer_spend'."""
    out = {}
    for domain, prefix in DOMAINS.items():
        for entry in sorted(resources.files(f"bizlytics.{domain}").iterdir(), key=lambda e: e.name):
            if entry.name.endswith(".sql"):
                out[f"{prefix}_{entry.name[:-4]}"] = entry.read_text()
    return out
