"""Intermediate tables in the folder that all executors share."""

from lumbung.sources.shared import new_folder, saved

__all__ = ["new_folder", "saved"]
