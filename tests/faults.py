"""Fault injection helpers for recovery tests."""

from contextlib import contextmanager
from unittest import mock

import pytest

from marquee.sources import files


@contextmanager
def stopping_at(marker, after=False):
    """Inject and expect a failure just before or after touching a path containing ``marker``."""
    original_touch = files.touch

    def failing_touch(spark, path):
        if after or marker not in path:
            original_touch(spark, path)
        if marker in path:
            raise OSError("simulated stop")

    with mock.patch.object(files, "touch", failing_touch):
        with pytest.raises(Exception, match="simulated stop"):
            yield
