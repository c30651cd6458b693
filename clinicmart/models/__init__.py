"""Machine learning jobs trained on sales history. They use the same calling convention as ``clinicmart.plans``."""

from clinicmart.models.catalogue import product_name_groups
from clinicmart.models.customers import customer_spend_forecast, lapse_risk_model
from clinicmart.models.dental import dental_uptake_model
from clinicmart.models.prices import unusual_sale_lines
from clinicmart.models.recommendations import product_recommendations
from clinicmart.models.revenue import clinic_revenue_forecast
from clinicmart.models.segments import customer_segments

__all__ = [
    "clinic_revenue_forecast",
    "customer_segments",
    "customer_spend_forecast",
    "dental_uptake_model",
    "lapse_risk_model",
    "product_name_groups",
    "product_recommendations",
    "unusual_sale_lines",
]
