"""A stand-in key-value store client for tests: lists kept in one JSON file, locked per call.

It implements only the list calls the record-list source uses. Made up for the
tests; it is not a store and talks to no server.
"""

import fcntl
import json
import os


class FileLists:
    def __init__(self, path):
        self.path = path

    def _update(self, fn):
        with open(self.path + ".lock", "a") as lock:
            fcntl.flock(lock, fcntl.LOCK_EX)
            data = json.load(open(self.path)) if os.path.exists(self.path) else {}
            out = fn(data)
            with open(self.path, "w") as f:
                json.dump(data, f)
            return out

    def llen(self, key):
        return self._update(lambda d: len(d.get(key, [])))

    def lrange(self, key, start, stop):
        def get(d):
            items = d.get(key, [])
            return items[start:] if stop == -1 else items[start : stop + 1]

        return self._update(get)

    def rpush(self, key, *values):
        return self._update(lambda d: (d.setdefault(key, []).extend(values), len(d[key]))[1])

    def delete(self, key):
        return self._update(lambda d: 1 if d.pop(key, None) is not None else 0)

    def xadd(self, key, fields):
        def add(d):
            stream = d.setdefault("stream:" + key, [])
            last = stream[-1][0] if stream else "0-0"
            ms, seq = (int(x) for x in last.split("-"))
            entry_id = f"{ms}-{seq + 1}"
            stream.append([entry_id, dict(fields)])
            return entry_id

        return self._update(add)

    def xrange(self, key, start, end, count=None):
        def get(d):
            def num(i):
                a, b = i.split("-")
                return (int(a), int(b))

            lo = (0, 0) if start == "-" else num(start)
            items = [(i, f) for i, f in d.get("stream:" + key, []) if num(i) >= lo]
            return items[:count] if count else items

        return self._update(get)


def make_client(path):
    return FileLists(path)
