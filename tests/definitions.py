"""Job definitions for checking results against reference SQL."""

from appgauge.catalog import JOBS
from appgauge.plans.schedule import outbox_attachments, scheduled_run_outbox

ALL_JOBS = {
    **JOBS,
    "scheduled_run_outbox": scheduled_run_outbox,
    "outbox_attachments": outbox_attachments,
}
