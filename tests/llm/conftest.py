import re

import pytest
from pyspark.serializers import CloudPickleSerializer


@pytest.fixture(autouse=True)
def tasks_need_no_installed_library(monkeypatch):
    """Assert that pickled tasks reference no spanloom code outside `spanloom.llm`, the only part shipped to executors."""
    original_dumps = CloudPickleSerializer.dumps

    def checked_dumps(serializer, task):
        pickled = original_dumps(serializer, task)
        assert not re.findall(rb"spanloom\.(?!llm)[\w.]+", pickled)
        return pickled

    monkeypatch.setattr(CloudPickleSerializer, "dumps", checked_dumps)
