"""Participation monitoring for online courses, on Spark.

The central table is the monitoring base, built by `build_monitoring_base` from a roster and the
`Logs` of attendance and submissions.
"""

from cohortwatch.course import (
    ASSIGNMENTS,
    LEGACY_PROGRAMME,
    SESSIONS,
    STANDARD_PROGRAMME,
    Programme,
)
from cohortwatch.operators.logs import Logs
from cohortwatch.plans.detail import build_detail_base
from cohortwatch.plans.exports import export_detail_bases, export_monitoring_bases
from cohortwatch.plans.monitoring import build_monitoring_base
from cohortwatch.sources.tables import (
    CourseFiles,
    CourseTables,
    open_course,
    read_logs_csv,
    read_roster_csv,
)

__all__ = [
    "ASSIGNMENTS",
    "LEGACY_PROGRAMME",
    "SESSIONS",
    "STANDARD_PROGRAMME",
    "CourseFiles",
    "CourseTables",
    "Logs",
    "Programme",
    "build_detail_base",
    "build_monitoring_base",
    "export_detail_bases",
    "export_monitoring_bases",
    "open_course",
    "read_logs_csv",
    "read_roster_csv",
]
