"""Exception types that callers can handle separately."""


class TabforgeError(Exception):
    """Base class for tabforge exceptions.

    ``stop_reason`` is a short error code, set when the input data prevents a run from continuing.
    """

    def __init__(self, message: str, stop_reason: str | None = None) -> None:
        super().__init__(message)
        self.stop_reason = stop_reason


class RecipeError(TabforgeError, ValueError):
    """A recipe or one of its settings is invalid."""


class MissingInputError(TabforgeError, FileNotFoundError):
    """A required source, manifest or model was not found."""


class ValidationError(TabforgeError, ValueError):
    """The data failed a blocking validation rule."""


class SummaryTooLargeError(TabforgeError):
    """A result that should scale with the schema, not the row count, exceeded its size limit."""
