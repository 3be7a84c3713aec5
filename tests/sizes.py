"""Lower size thresholds so small tables exercise the large-file and hot-key code paths."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

import pytest


@contextmanager
def as_if_large() -> Iterator[None]:
    """Temporarily read every CSV file in splits and lower the hot-key threshold to 50 rows."""
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr("tallydesk.sources.csv_files.WHOLE_FILE_BYTES", -1)
        patch.setattr("tallydesk.operators.joins.HOT_KEY_ROWS", 50)
        yield
