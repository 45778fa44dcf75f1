"""Exceptions that fail a job."""


class CaregridError(Exception):
    """Base class for all caregrid exceptions."""


class MissingInputError(CaregridError):
    """A required input file or stored table does not exist."""


class LayoutError(CaregridError):
    """An input does not match its declared layout."""


class QualityError(CaregridError):
    """A data-quality check failed in strict mode."""
