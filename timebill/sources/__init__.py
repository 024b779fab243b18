"""Declared schemas, readers and writers."""

from . import schemas
from .tables import (
    Tables, folder_names, path_exists, read_json_table, read_table, table_path, write_json_table, write_table,
)
from .text_files import write_text_files

__all__ = ["schemas", "Tables", "folder_names", "path_exists", "read_json_table", "read_table", "table_path",
           "write_json_table", "write_table", "write_text_files"]
