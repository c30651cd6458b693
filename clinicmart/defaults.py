"""Business rules and standard report parameters for the dashboard. Jobs accept most of them as keyword arguments."""

from datetime import date

# The product catalogue has no category column, so products are categorized by these keywords in their names.
CONSULT = "consult"
DENTAL = "dental"

# A consult or a dental sale counts as a follow-up if it occurs within this many days after a consult.
FOLLOW_UP_DAYS = 14

# A customer has lapsed after this many calendar months without a purchase. Periods start in August 2018
# and are labelled with their number and date range, e.g. "1. 01-Aug-2018 to 31-Jul-2019".
LAPSE_MONTHS = 12
LAPSE_START_YEAR = 2018
LAPSE_START_MONTH = 8
PERIOD_LABEL = "%d. %s to %s"
PERIOD_DATE_FORMAT = "dd-MMM-yyyy"

# A customer is active in a month if they also bought within this many preceding months. Reported from January 2020.
LOOK_BACK_MONTHS = 18
ACTIVE_START_YEAR = 2020

LEDGERS = ("journal_a", "journal_b", "journal_c")

# ``as_of`` defaults to today unless this environment variable overrides it. This lets a scheduler rerun a past
# date, and keeps all jobs on the same date when a run crosses midnight.
AS_OF_ENV_VAR = "CLINICMART_AS_OF"

# Models are trained on sales before this date, leaving the following year as a test set.
MODEL_CUTOFF = date(2024, 7, 1)

# Exclusive end dates of the backfill batches. Loading in batches means an interruption loses at most one.
LOAD_CUTOFFS = ("2024-01-01", "2025-01-01")
