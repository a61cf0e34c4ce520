"""Exceptions that callers can handle."""


class ConfigError(ValueError):
    """A model config or session setting is missing, malformed or incompatible with the data."""


class SchemaMismatchError(ValueError):
    """A batch's schema does not match the target layer."""


class MissingClassError(ValueError):
    """The training data is missing the fraud or non-fraud class."""


class StageFailedError(RuntimeError):
    """A stage of the production run failed. The original exception is chained."""


class RunStoppedError(RuntimeError):
    """The production run was stopped on request before its current stage completed."""
