"""Exceptions raised by rowferry."""


class SetupError(Exception):
    """A job cannot start because a required table, key, code list or setting is missing or invalid."""


class RowsRefused(Exception):
    """A store rejected at least one row of an append. Some of the other rows may have been written."""


class Overtaken(Exception):
    """A concurrent writer appended to the table after it was read. Nothing was written; compare the rows again."""
