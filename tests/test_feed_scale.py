"""Jobs over the whole feed decode it once and never send all of it to every executor."""

from vigil.plans import alert_store, lateness
from vigil.sources.tables import read_log_feed


def plan_of(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_alerts_read_stored_matches(spark, sf01):
    assert "msg_value" not in plan_of(alert_store.brute_force_alerts(read_log_feed(spark, sf01)))


def test_late_events_read_stored_arrivals(spark, sf01):
    assert "msg_value" not in plan_of(lateness.late_event_audit(spark, sf01))
