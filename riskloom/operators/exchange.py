"""Messages between tasks that run side by side.

Spark's own ``allGather`` takes a second a call, too long for tasks that talk thousands of
times. It only names a new folder here, on storage that all executors share; messages are files
in it. A task deletes each of its files once every task has read it.
"""

from __future__ import annotations

import json
import sys
import time
import uuid

import pyarrow as pa
from pyarrow import fs
from pyspark import BarrierTaskContext, cloudpickle

cloudpickle.register_pickle_by_value(sys.modules[__name__])

LONGEST_WAIT = 0.005  # seconds between two looks for a message


def shared_storage(folder: str) -> tuple[fs.FileSystem, str] | None:
    """Where ``folder`` is, None if only Spark can read it."""
    try:
        return fs.FileSystem.from_uri(f"file://{folder[5:]}" if folder.startswith("file:/") and folder[6] != "/" else folder)
    except (pa.ArrowException, OSError):
        return None


class Exchange:
    """Tells every task of a barrier stage what each of them says."""

    def __init__(self, folder: str):
        context = BarrierTaskContext.get()
        self.place = context.partitionId()
        name = context.allGather(uuid.uuid4().hex)[0]  # a repeated stage gets another folder
        self.storage, path = shared_storage(folder)
        self.folder = f"{path}/{name}"
        self.storage.create_dir(self.folder)
        self.n_tasks, self.turn = len(context.getTaskInfos()), 0

    def _path(self, turn: int, place: int) -> str:
        return f"{self.folder}/{turn}-{place}"

    def tell(self, message: object) -> list:
        """The messages of all tasks, in the order of their partitions."""
        path = self._path(self.turn, self.place)
        with self.storage.open_output_stream(f"{path}.new") as out:
            out.write(json.dumps(message).encode())
        self.storage.move(f"{path}.new", path)  # nobody reads half a message
        told = [json.loads(self._read(self._path(self.turn, place))) for place in range(self.n_tasks)]
        if self.turn:  # all have sent this turn's message, so all have read the last one
            self.storage.delete_file(self._path(self.turn - 1, self.place))
        self.turn += 1
        return told

    def _read(self, path: str) -> bytes:
        wait = 0.0005
        while True:
            try:
                with self.storage.open_input_stream(path) as source:
                    return source.read()
            except FileNotFoundError:
                time.sleep(wait)
                wait = min(2 * wait, LONGEST_WAIT)
