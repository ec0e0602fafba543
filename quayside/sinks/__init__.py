"""Sinks that write tables to file storage, JDBC databases and raw archives."""

from quayside.sinks.dataset import Change, Dataset, Destination
from quayside.sinks.files import FileStore

__all__ = ["Change", "Dataset", "Destination", "FileStore"]
