"""Jobs that normalize event timestamps from all datasets to a common time zone."""

from siftwork.plans.timeline.events import event_local_times

__all__ = ["event_local_times"]
