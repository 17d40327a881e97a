"""Avro binary encoding of the 25-leaf ad, framed with a schema id.

A framed value is byte 0, the schema id as 4 big-endian bytes, then the
Avro binary body: fields in schema order; ints as zigzag variable-length
integers; strings as their UTF-8 byte length (so encoded) then the bytes;
booleans as one byte; each optional field as a union with null first,
written as 0 for null or 2 followed by the value.

Encoding is a plain Spark expression (binary pieces joined by ``concat``),
so it runs JVM-side. Decoding walks variable-length
fields one after another, which column expressions cannot do without
repeating every earlier field per leaf, so it runs as an Arrow-batched
pandas UDF over the value column only.
"""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from adwright.functions.json import with_evaluated_once
from adwright.schemas import AD_LEAVES, AD_SCHEMA_ID

# ---------------------------------------------------------------- encoding


def _byte(value: int) -> Column:
    return F.unhex(F.lit(f"{value:02X}"))


def _varint(z: Column) -> Column:
    """Variable-length encoding of a non-negative long below 2**35.

    All five 7-bit groups are packed into one long with their continuation
    bits set, the last used group's bit is cleared, and the leading bytes
    are cut from its hex form: one small arithmetic expression per field.
    """
    size = (F.lit(1) + (z >= 1 << 7).cast("int") + (z >= 1 << 14).cast("int")
            + (z >= 1 << 21).cast("int") + (z >= 1 << 28).cast("int"))
    packed = F.lit(0).cast("long")
    for i in range(5):
        group = F.shiftright(z, 7 * i).bitwiseAND(0x7F).bitwiseOR(0x80)
        packed = packed + F.shiftleft(group, 8 * (4 - i))
    last_bit = F.call_function("shiftleft", F.lit(0x80).cast("long"), (F.lit(5) - size) * 8)
    packed = packed - last_bit
    return F.unhex(F.substring(F.lpad(F.hex(packed), 10, "0"), F.lit(1), size * 2))


def zigzag(value: Column) -> Column:
    """Zigzag mapping of a 32-bit int to a non-negative long."""
    n = value.cast("long")
    return F.shiftleft(n, 1).bitwiseXOR(F.shiftright(n, 63))


_INT, _BOOL, _TEXT = 0, 1, 2


def _leaf_piece(leaf: Column) -> Column:
    """Avro bytes of one described leaf (see ``with_encoded_ad``)."""
    value = (F.when(leaf["kind"] == _INT, _varint(leaf["z"]))
             .when(leaf["kind"] == _BOOL, F.when(leaf["flag"], _byte(1)).otherwise(_byte(0)))
             .otherwise(F.concat(_varint(leaf["z"]), leaf["data"])))
    return (F.when(leaf["required"], value)
            .when(leaf["present"], F.concat(_byte(2), value))
            .otherwise(_byte(0)))


def with_encoded_ad(df: DataFrame, out: str, prefix: str = "",
                    schema_id: int = AD_SCHEMA_ID) -> DataFrame:
    """Add column ``out``: the framed Avro binary of the ad in ``df``.

    ``prefix`` names a struct column holding the ad (``"ad."``); by default
    the ad's fields are top-level columns. Each leaf is described by one
    struct of the same shape (kind, required, zigzag value or length, UTF-8
    bytes, boolean, present); one ``transform`` turns the array of leaves
    into byte pieces and one ``aggregate`` joins them, so the encoding
    expression exists once however many leaves the ad has.
    """
    leaves = []
    for path, dtype, required in AD_LEAVES:
        col = F.col(prefix + path)
        if isinstance(dtype, T.IntegerType):
            kind, z, data, flag = _INT, zigzag(col), F.lit(None).cast("binary"), F.lit(None).cast("boolean")
        elif isinstance(dtype, T.BooleanType):
            kind, z, data, flag = _BOOL, F.lit(None).cast("long"), F.lit(None).cast("binary"), col
        else:
            data = F.encode(col, "UTF-8")
            kind, z, flag = _TEXT, zigzag(F.octet_length(data)), F.lit(None).cast("boolean")
        leaves.append(F.struct(F.lit(kind).alias("kind"), F.lit(required).alias("required"),
                               z.alias("z"), data.alias("data"), flag.alias("flag"),
                               col.isNotNull().alias("present")))
    pieces = F.transform(F.array(*leaves), _leaf_piece)
    body = F.aggregate(pieces, F.unhex(F.lit("")), lambda acc, piece: F.concat(acc, piece))
    return with_evaluated_once(df, frame(body, schema_id), out)


def int32_bytes(value: Column) -> Column:
    """4-byte big-endian two's-complement form of an int."""
    return F.unhex(F.lpad(F.hex(value.cast("long").bitwiseAND(0xFFFFFFFF)), 8, "0"))


def frame(body: Column, schema_id: int = AD_SCHEMA_ID) -> Column:
    """Byte 0, the schema id as 4 big-endian bytes, then the body."""
    return F.concat(_byte(0), F.unhex(F.lit(f"{schema_id:08X}")), body)


def bytes_to_int32(data: Column) -> Column:
    """Big-endian signed int of exactly 4 bytes, else null."""
    unsigned = F.conv(F.hex(data), 16, 10).cast("long")
    signed = F.when(unsigned >= 2 ** 31, unsigned - 2 ** 32).otherwise(unsigned)
    return F.when(F.octet_length(data) == 4, signed.cast("int"))


# ---------------------------------------------------------------- decoding

_LEAF_NAMES = [path.replace(".", "__") for path, _t, _r in AD_LEAVES]

DECODED_SCHEMA = T.StructType(
    [T.StructField(name, dtype, True) for name, (_p, dtype, _r) in zip(_LEAF_NAMES, AD_LEAVES)]
    + [T.StructField("error", T.StringType(), True)])


class _Truncated(Exception):
    pass


def _read_long(buf: bytes, pos: int) -> tuple[int, int]:
    result, shift = 0, 0
    while True:
        if pos >= len(buf):
            raise _Truncated("cut-off integer")
        byte = buf[pos]
        pos += 1
        result |= (byte & 0x7F) << shift
        if not byte & 0x80:
            break
        shift += 7
        if shift > 63:
            raise ValueError("integer longer than 10 bytes")
    return (result >> 1) ^ -(result & 1), pos


def decode_framed(buf: bytes | None, schema_id: int = AD_SCHEMA_ID) -> tuple[list, str | None]:
    """Leaves of one framed ad, or an error text. Pure Python, per value."""
    if buf is None:
        return [], "null value"
    if len(buf) < 5:
        return [], "frame shorter than its header"
    if buf[0] != 0:
        return [], f"wrong first byte {buf[0]}"
    found = int.from_bytes(buf[1:5], "big", signed=True)
    if found != schema_id:
        return [], f"unknown schema id {found}"
    pos, out = 5, []
    try:
        for path, dtype, required in AD_LEAVES:
            if not required:
                branch, pos = _read_long(buf, pos)
                if branch == 0:
                    out.append(None)
                    continue
                if branch != 1:
                    return [], f"bad union branch {branch} at {path}"
            if isinstance(dtype, T.IntegerType):
                value, pos = _read_long(buf, pos)
                if not -2 ** 31 <= value < 2 ** 31:
                    return [], f"int out of range at {path}"
                out.append(value)
            elif isinstance(dtype, T.BooleanType):
                if pos >= len(buf):
                    raise _Truncated("cut-off boolean")
                if buf[pos] not in (0, 1):
                    return [], f"bad boolean at {path}"
                out.append(buf[pos] == 1)
                pos += 1
            else:
                size, pos = _read_long(buf, pos)
                if size < 0:
                    return [], f"negative length at {path}"
                if pos + size > len(buf):
                    raise _Truncated("cut-off string")
                out.append(buf[pos:pos + size].decode("utf-8"))
                pos += size
    except _Truncated as exc:
        return [], f"truncated body: {exc}"
    except (ValueError, UnicodeDecodeError) as exc:
        return [], f"undecodable body: {exc}"
    if pos != len(buf):
        return [], f"{len(buf) - pos} trailing bytes"
    return out, None


@F.pandas_udf(DECODED_SCHEMA)
def decode_framed_ads(values: pd.Series) -> pd.DataFrame:
    """Vectorised wrapper: one decoded row (or an error) per value.

    An ad that is sent again has the same bytes; equal values of a batch are decoded once.
    """
    rows = []
    width = len(_LEAF_NAMES)
    places, distinct = pd.factorize(values, use_na_sentinel=False)
    for value in distinct:
        leaves, error = decode_framed(value if isinstance(value, bytes) else None)
        rows.append((leaves if error is None else [None] * width) + [error])
    frame_ = pd.DataFrame(rows, columns=_LEAF_NAMES + ["error"])
    for name, (_p, dtype, _r) in zip(_LEAF_NAMES, AD_LEAVES):
        if isinstance(dtype, T.IntegerType):
            frame_[name] = frame_[name].astype("Int32")
        elif isinstance(dtype, T.BooleanType):
            frame_[name] = frame_[name].astype("boolean")
    return frame_.take(places).reset_index(drop=True)


def nest_decoded(decoded: Column) -> Column:
    """The decoded flat leaves rebuilt as the nested ad struct (null on error)."""
    top: list[tuple[str, Column]] = []
    groups: dict[str, list[Column]] = {}
    for name, (path, _t, _r) in zip(_LEAF_NAMES, AD_LEAVES):
        leaf = decoded[name]
        if "." in path:
            parent, child = path.split(".")
            if parent not in groups:
                groups[parent] = []
                top.append((parent, None))
            groups[parent].append(leaf.alias(child))
        else:
            top.append((path, leaf))
    fields = [(F.struct(*groups[n]) if c is None else c).alias(n) for n, c in top]
    return F.when(decoded["error"].isNull(), F.struct(*fields))
