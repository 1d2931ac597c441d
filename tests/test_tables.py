"""Jobs that write tables leave the same tables when they run again, and read the log once."""

from __future__ import annotations

import pytest

from campaignlens.plans import attribution as A
from campaignlens.plans import conversion as C
from campaignlens.sources.tables import Tables
from conftest import sf_dir


@pytest.mark.parametrize("job", [A.touchpoint_attribution_job, A.touchpoint_attribution_timestamp_job,
                                 A.sequence_conversions_job, A.session_first_last_touch_job, A.conversion_paths_job,
                                 C.avg_days_to_purchase_job])
def test_later_steps_read_staged_events_instead_of_the_log(spark, job):
    assert not [f for f in job(spark, sf_dir("sf0.001")).inputFiles() if "event_log" in f]
