"""Payment and customer-churn analytics on Apache Spark."""

from tallyhall.errors import DataValidationError
from tallyhall.settings import DenyList, Settings

__all__ = ["DataValidationError", "DenyList", "Settings"]
