"""Running an external program over each partition's rows."""

from __future__ import annotations

import subprocess
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame


def pipe_partitions(df: DataFrame, column: str, command: list[str], env: dict | None = None) -> DataFrame:
    """Feed each partition's ``column`` values, one line each, to ``command`` (an argument
    list, no shell) and return its output lines as ``line``.

    One process per partition; rows stream in as Arrow batches and are written to the
    program's stdin, so a partition never has to fit in Python memory at once except
    for the program's own output.
    """
    cmd = list(command)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        proc = subprocess.Popen(cmd, stdin=subprocess.PIPE, stdout=subprocess.PIPE, env=env)
        import threading
        out_chunks: list[bytes] = []
        reader = threading.Thread(target=lambda: out_chunks.append(proc.stdout.read()))
        reader.start()
        for b in batches:
            text = "".join(f"{v}\n" for v in b[column].fillna(""))
            proc.stdin.write(text.encode("utf-8"))
        proc.stdin.close()
        reader.join()
        proc.wait()
        if proc.returncode != 0:
            raise RuntimeError(f"{cmd[0]} exited with {proc.returncode}")
        lines = b"".join(out_chunks).decode("utf-8", errors="replace").split("\n")
        if lines and lines[-1] == "":
            lines.pop()
        yield pd.DataFrame({"line": lines})

    return df.select(column).mapInPandas(run, "line string")
