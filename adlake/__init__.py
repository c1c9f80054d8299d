"""adlake: an hourly ad-performance warehouse built on Spark DataFrames.

Seven platform exports are conformed to one unified row, quarantined rows are
set aside, spend is converted to USD at hourly rates, and a star schema is
loaded for reports, data-quality checks and message publishing.
"""

from adlake.session import configure_session, work_root

__all__ = ["configure_session", "work_root"]
