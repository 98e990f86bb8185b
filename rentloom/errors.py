"""Exceptions that deliberately abort a job. Retrying with the same input will not help."""


class JobError(Exception):
    """A job aborted, leaving its stores unchanged."""


class ValidationError(JobError):
    """A batch violated the hard validation rule identified by ``rule``."""

    def __init__(self, rule: str, detail: str):
        super().__init__(rule, detail)
        self.rule = rule
        self.detail = detail

    def __str__(self) -> str:
        return f"{self.rule}: {self.detail}"


class BronzeValidationError(ValidationError):
    """Bronze records failed validation and cannot be loaded into staging."""


class CleanValidationError(ValidationError):
    """A run failed validation before or after cleaning and cannot be published."""


class IntegrityError(ValidationError):
    """The reporting star schema failed a key integrity check."""


class CommitConflictError(JobError):
    """A concurrent writer committed a version of the store first."""
