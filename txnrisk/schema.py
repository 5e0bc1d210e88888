"""Payment schema: field names in files and messages, and column names in tables."""

import re
from collections.abc import Iterable
from urllib.parse import unquote

# Field names in CSV headers, JSON messages and saved models, in model order.
FEATURE_NAMES = ("Time", *(f"V{number}" for number in range(1, 29)), "Amount")
LABEL_NAME = "Class"

ID = "txn_id"
LABEL = "is_fraud"
# Corrupt-record column for history read from CSV: holds the raw text of lines with the wrong number of fields.
UNPARSED_LINE = "unread_line"

FEATURES = ("time_s", *(name.lower() for name in FEATURE_NAMES[1:]))

# Column holding the index of each row's disjoint subset (fold or day) in jobs that fit several models at once.
PART = "part"

DEFAULT_SEED = 42

_FEATURE_NAME_TO_COLUMN = dict(zip(FEATURE_NAMES, FEATURES))
_COLUMN_TO_FEATURE_NAME = dict(zip(FEATURES, FEATURE_NAMES))
_CUSTOM_FEATURE_PREFIX = "input_"


def column_of(feature_name: str) -> str:
    """Return the table column name for a feature.

    Custom feature names are prefixed, and characters other than lowercase letters and digits are hex-escaped. This
    lets names contain any character or differ only in case, and prevents collisions with internal columns.
    """
    escaped = re.sub(
        r"[^a-z0-9]+", lambda match: "_" + match[0].encode().hex("_"), feature_name
    )
    return _FEATURE_NAME_TO_COLUMN.get(feature_name, _CUSTOM_FEATURE_PREFIX + escaped)


def feature_columns(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the feature columns among the given column names."""
    return tuple(
        column
        for column in columns
        if column in _COLUMN_TO_FEATURE_NAME
        or column.startswith(_CUSTOM_FEATURE_PREFIX)
    )


def get_feature_names(columns: Iterable[str]) -> tuple[str, ...]:
    """Return the original feature name for each feature column in `columns`."""
    return tuple(
        _COLUMN_TO_FEATURE_NAME.get(column)
        or unquote(column.removeprefix(_CUSTOM_FEATURE_PREFIX).replace("_", "%"))
        for column in feature_columns(columns)
    )
