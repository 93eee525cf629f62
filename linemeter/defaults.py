"""Default business constants. Functions that use one also accept an override as an argument."""

from datetime import UTC, datetime

# Calls included in a contract.
CALL_QUOTA = 1000

# Baseline mean daytime charge, and the relative deviation from a mean that still counts as normal.
MEAN_CHARGE = 30.515905511811063
TOLERANCE = 0.2

# Labels of the three charge bands.
ABOVE_LABEL = "Above avg"
WITHIN_LABEL = "in avg"
UNDER_LABEL = "Under avg"

# Churn topic payloads for churned and retained customers.
CHURNED_FLAG = "True"
NOT_CHURNED_FLAG = "False"

# Field delimiter for messages and roster lines.
FIELD_SEPARATOR = ";"

# Boundary between historical and live data, used for backfills and model training.
CUTOVER = datetime(2024, 3, 1, tzinfo=UTC)
