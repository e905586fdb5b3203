"""Column helpers shared by the operators.  All of them are built-in Spark
expressions, so they stay inside whole-stage code generation."""

from flowtriage.functions.text import strip_unicode_space, python_float_text, UNICODE_SPACE_CLASS
from flowtriage.functions.privacy import pseudonymize_ip
from flowtriage.functions.alerts import severity, is_threat
from flowtriage.functions.timecols import audit_instant, flow_second, utc_hour

__all__ = ["strip_unicode_space", "python_float_text", "UNICODE_SPACE_CLASS",
           "pseudonymize_ip", "severity", "is_threat", "audit_instant", "flow_second", "utc_hour"]
