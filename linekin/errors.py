"""Exceptions that callers are expected to handle, and config validation helpers."""


class ConfigError(ValueError):
    """A setting is invalid or references a missing column."""


class DataCheckError(RuntimeError):
    """A data quality check required by downstream steps failed."""


def require_choice(setting: str, value: str, choices: tuple[str, ...]) -> None:
    """Raise ``ConfigError`` if ``value`` is not one of ``choices``."""
    if value not in choices:
        raise ConfigError(
            f"{setting} must be one of {', '.join(choices)}; got {value!r}"
        )


def require_positive(**settings: float) -> None:
    """Raise ``ConfigError`` if any setting is zero or negative."""
    for setting, value in settings.items():
        if value <= 0:
            raise ConfigError(f"{setting} must be positive; got {value!r}")


def require_fraction(**settings: float) -> None:
    """Raise ``ConfigError`` if any setting is outside the range (0, 1]."""
    for setting, value in settings.items():
        if not 0 < value <= 1:
            raise ConfigError(f"{setting} must be above 0 and at most 1; got {value!r}")
