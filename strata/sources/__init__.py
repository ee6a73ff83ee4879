"""Reading and writing tables, stored scalers and stored models."""

from strata.sources.tables import (
    TRIP_SCHEMA,
    read_table,
    read_trips,
    require_columns,
    table_path,
    write_report,
    write_stage,
)
from strata.sources.models import load_model, load_scaler, save_model, save_scaler
from strata.sources.store import StageStore, shared_dir

__all__ = [
    "TRIP_SCHEMA",
    "StageStore",
    "load_model",
    "load_scaler",
    "read_table",
    "read_trips",
    "require_columns",
    "save_model",
    "save_scaler",
    "shared_dir",
    "table_path",
    "write_report",
    "write_stage",
]
