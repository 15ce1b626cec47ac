"""Helpers for principals: the users, apps and groups that hold a role in a workspace."""

from pyspark.sql import Column
from pyspark.sql import functions as F

ADMIN = "Admin"
ROLES = (ADMIN, "Member", "Contributor", "Viewer")


def principal_id(role: Column, identifier: Column) -> Column:
    """Build a user node id, ``role:identifier``, or null if either part is null. Each role gets its own node."""
    return F.concat(role, F.lit(":"), identifier)


def is_email_address(identifier: Column) -> Column:
    """Check whether an identifier is an email address rather than an app or group id."""
    return identifier.contains("@")


def person(identifier: Column) -> Column:
    """Return the identifier as a lowercase email address, or null for apps and groups."""
    return F.when(is_email_address(identifier), F.lower(identifier))
