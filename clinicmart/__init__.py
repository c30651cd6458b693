"""Spark jobs that turn the sales warehouse and ledgers of a group of animal clinics into dashboard data.

This package exports the building blocks: sources, the three warehouse extracts and the four customer analyses, which
work on any DataFrame with the required columns. End-to-end jobs are in ``plans``, ``models`` and ``streaming``.
"""

from clinicmart.operators.columns import drop_empty_columns, stack
from clinicmart.operators.filters import (
    in_date_range,
    lines_of_products,
    products_with_keyword,
    visits_for_products,
)
from clinicmart.operators.retention import (
    active_customer_lines,
    customers_in_both,
    customers_only_in,
    lapsed_customer_lines,
)
from clinicmart.operators.sequences import dental_visits_after_consult, follow_up_lines
from clinicmart.plans.refresh.full import published_dataset, refresh_dashboard
from clinicmart.session import build_session
from clinicmart.sources.base import Catalog, Folder, Frames, Source, SourceError
from clinicmart.sources.jdbc import Database
from clinicmart.sources.views import roster_view, sales_view, visit_view
from clinicmart.sources.warehouse import Warehouse

__all__ = [
    "Catalog",
    "Database",
    "Folder",
    "Frames",
    "Source",
    "SourceError",
    "Warehouse",
    "active_customer_lines",
    "build_session",
    "customers_in_both",
    "customers_only_in",
    "dental_visits_after_consult",
    "drop_empty_columns",
    "follow_up_lines",
    "in_date_range",
    "lapsed_customer_lines",
    "lines_of_products",
    "products_with_keyword",
    "published_dataset",
    "refresh_dashboard",
    "roster_view",
    "sales_view",
    "stack",
    "visit_view",
    "visits_for_products",
]
