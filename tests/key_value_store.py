"""A stand-in for a key-value store that tasks can reach without a server: each request becomes a file."""

import json
import time
from fnmatch import fnmatchcase
from pathlib import Path
from uuid import uuid4

from airtally.sinks.hashes import ConnectionFactory


def make_fake_store_factory(folder: Path) -> ConnectionFactory:
    """A ``connect`` function whose clients also show the ``requests`` made so far and the resulting ``content``."""
    folder.mkdir()

    class Client:
        def pipeline(self, transaction):
            self.fields = []
            return self

        def hset(self, *field):
            self.fields.append(field)

        def execute(self):
            (folder / f"{time.time_ns()}-{uuid4().hex}").write_text(
                json.dumps(self.fields)
            )

        def hgetall(self, wanted):
            return {
                field: value
                for (key, field), value in self.content().items()
                if key == wanted
            }

        def scan_iter(self, pattern):
            return (key for key, _ in self.content() if fnmatchcase(key, pattern))

        def close(self):
            self.fields = None

        def requests(self):
            return [json.loads(path.read_text()) for path in sorted(folder.iterdir())]

        def content(self):
            return {
                (key, field): value
                for fields in self.requests()
                for key, field, value in fields
            }

    return Client
