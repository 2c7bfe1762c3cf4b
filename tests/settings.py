"""Context managers that temporarily override the shared Spark session's config or inject file system failures."""

from contextlib import contextmanager
from itertools import count

import pytest

from homelake.sources.storage import Folder


@contextmanager
def session_settings(spark, settings: dict[str, str]):
    """Temporarily override Spark SQL settings. Keys omit the ``spark.sql.`` prefix."""
    original_settings = {name: spark.conf.get(f"spark.sql.{name}") for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(f"spark.sql.{name}", value)
        yield
    finally:
        for name, value in original_settings.items():
            spark.conf.set(f"spark.sql.{name}", value)


@contextmanager
def stopped_after_renames(n_renames: int):
    """Allow ``n_renames`` file or folder renames, fail the next, and assert that the block raises ``ConnectionError``."""
    original_move_to = Folder.move_to
    call_counter = count()

    def move_or_fail(self, target):
        if next(call_counter) >= n_renames:
            raise ConnectionError("the cluster went away")
        original_move_to(self, target)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(Folder, "move_to", move_or_fail)
        yield
