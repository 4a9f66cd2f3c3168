"""Exceptions that abort a job before it persists any data."""


class SchemaError(ValueError):
    """Required fields are missing or have the wrong type."""


class ConstraintError(ValueError):
    """Rows violate a constraint of the target table."""


class SkippedFilesError(ValueError):
    """Raw files cannot be loaded; ``skipped`` maps each file to the reason."""

    def __init__(self, skipped: dict[str, str]) -> None:
        lines = sorted(f"{name}: {reason}" for name, reason in skipped.items())
        super().__init__("raw files cannot be loaded:\n" + "\n".join(lines))
        self.skipped = skipped
