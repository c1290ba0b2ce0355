"""pushrpm: push-notification revenue reporting on Spark.

The library turns a daily revenue-and-click-rate feed (``daily_rpc``) and a
user activity table (``user_metrics``) into the RPM (revenue per thousand
notifications received) reports an ad-operations team reads every day:

* the segment report: receives and RPM per advertiser, with a Blended
  all-advertiser row, for every country x platform segment;
* the age-cohort report: clicks priced at the day's click rate, by country
  bucket, platform, advertiser and subscriber age bucket;
* chart-ready reshapes of the segment report, data-quality checks, trend and
  coverage reports, streaming variants and batch jobs that write the outputs.

Everything is expressed as DataFrame transformations so that Catalyst plans
one job per report over all segments at once.
"""

from pushrpm.config import DEFAULT_AS_OF

__all__ = ["DEFAULT_AS_OF"]
