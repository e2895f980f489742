"""Exceptions that fail a job before it publishes invalid data."""


class CatalogError(Exception):
    """Base class of the library's errors."""


class MalformedLineLimitError(CatalogError):
    """Raised when a file exceeds the allowed number of malformed lines."""


class UnreadableValueError(CatalogError):
    """Raised when strict cleaning finds a value that does not match its declared type."""


class KeyViolationError(CatalogError):
    """Raised when a key column does not uniquely identify rows."""


class TableExistsError(CatalogError):
    """Raised when a table already exists and overwriting was not requested."""


class TableNotFoundError(CatalogError):
    """Raised when a table has no completed write."""
