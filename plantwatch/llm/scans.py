"""Running sums over groups that are too large for one task."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from plantwatch.llm.tables import stored

MODULUS = (1 << 61) - 1
_P = np.uint64(MODULUS)
_HALF, _REST, _LOW = np.uint64(30), np.uint64(31), np.uint64((1 << 30) - 1)


def _cumulative(values: np.ndarray) -> np.ndarray:
    """Running sums modulo 2**61 - 1; halves are summed apart, so that nothing overflows."""
    high, low = np.cumsum(values >> _HALF), np.cumsum(values & _LOW)
    return ((((high << _HALF) & _P) | (high >> _REST)) + low) % _P


def _scan(batches: Iterator[pa.RecordBatch], group: list[str], values: dict[str, str]) -> Iterator[pa.RecordBatch]:
    """Sums within one sorted partition, then a row that says how far its last group got."""
    part, last, carry, head, schema = TaskContext.get().partitionId(), None, dict.fromkeys(values, 0), True, None
    for batch in batches:
        if not len(batch):
            continue
        keys = np.column_stack([batch[name].to_numpy() for name in group])
        new = np.append(last is None or tuple(keys[0]) != last, (keys[1:] != keys[:-1]).any(axis=1))
        start = np.maximum.accumulate(np.where(new, np.arange(len(keys)), -1))
        if last is None:
            new[0] = False  # the first group may have begun in an earlier partition
        inside = head & (np.cumsum(new) == 0)
        columns = {name: batch[name] for name in batch.schema.names}
        for name, out in values.items():
            value = batch[name].to_numpy().astype(np.uint64)
            total = np.append(np.uint64(0), _cumulative(value))
            before = np.where(start < 0, _P - np.uint64(carry[name]), total[np.maximum(start, 0)])
            sums = (total[1:] + _P - before % _P) % _P
            carry[name] = int(sums[-1])
            columns[out] = pa.array(sums.astype(np.int64))
        last, head = tuple(keys[-1]), bool(inside[-1])
        columns |= {"part": pa.array(np.full(len(keys), part, np.int32)), "head": pa.array(inside),
                    "edge": pa.array(np.zeros(len(keys), bool))}
        result = pa.RecordBatch.from_pydict(columns)
        schema = result.schema
        yield result
    if schema is not None:
        row = dict.fromkeys(schema.names) | {"part": part, "head": head, "edge": True}
        row |= dict(zip(group, map(int, last))) | {out: carry[name] for name, out in values.items()}
        yield pa.RecordBatch.from_pylist([row], schema=schema)


def running_sums(df: DataFrame, group: list[str], order: list[str], values: dict[str, str]) -> DataFrame:
    """The rows, with the sum of each column of ``values`` over their group up to and including them.

    ``values`` maps columns to the names of their sums, which are taken modulo
    2**61 - 1; both they and the columns of ``group`` are longs without nulls,
    and values lie below the modulus.  Rows are sorted over all tasks by group
    and ``order``, so one group may fill many tasks: each of them passes on only
    how far its last group got.  The result is stored in the work folder.
    """
    keys = [*group, *order]
    schema = StructType([StructField(field.name, field.dataType) for field in df.schema])
    for out in values.values():
        schema = schema.add(out, "long")
    schema = schema.add("part", "integer").add("head", "boolean").add("edge", "boolean")
    rows = stored(df.repartitionByRange(*keys).sortWithinPartitions(*keys).mapInArrow(
        lambda batches: _scan(batches, group, values), schema), "running-sums")
    # One row for each task of the sort.
    edges = rows.filter("edge").select("part", "head", *group, *values.values()).orderBy("part").collect()
    before, carried = None, []
    for edge in edges:
        key, sums = [edge[g] for g in group], [edge[v] for v in values.values()]
        if before is not None:
            carried.append((edge["part"], *before[0], *before[1]))
            if edge["head"] and before[0] == key:
                sums = [(a + b) % MODULUS for a, b in zip(sums, before[1])]
        before = (key, sums)
    names = ["_part", *(f"_g{i}" for i in range(len(group))), *(f"_v{i}" for i in range(len(values)))]
    carry = df.sparkSession.createDataFrame(carried, ", ".join(f"{n} long" for n in names))
    goes_on = F.col("head") & F.col("_part").isNotNull()
    for i, name in enumerate(group):
        goes_on &= F.col(name) == F.col(f"_g{i}")
    sums = [F.when(goes_on, (F.col(v) + F.col(f"_v{i}")) % MODULUS).otherwise(F.col(v)).alias(v)
            for i, v in enumerate(values.values())]
    found = rows.filter("not edge").join(F.broadcast(carry), F.col("part") == F.col("_part"), "left")
    return found.select(*(F.col(c) for c in df.columns), *sums)
