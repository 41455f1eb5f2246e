"""Fill-in-the-middle training texts: a document cut twice, its middle moved to the end.

Cuts fall between whole units, lines for example.  The characters of many texts
are reduced to a few classes and held as one wavelet matrix.  The number of units
up to any position is a sum of its rank queries, and bisection on these counts
finds all cuts of a batch together, without listing a single unit.
"""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from logtally.llm.wavelet import WaveletMatrix, bisect_counts
from logtally.session import python_workers_import_logtally

# Classes of characters; all others are class 0.
_CLASSES = {1: " \t\v\f\r", 2: ".!?。！？", 3: "\n"}
# The classes whose characters end a unit.
UNITS = {"line": (3,), "sentence": (2, 3), "word": (1, 3)}
SENTINELS = ("<P>", "<S>", "<M>")
# Characters that are looked at together.
_CHARACTERS = 4_000_000

_CLASS_OF = np.zeros(1 << 16, np.uint8)
for _number, _characters in _CLASSES.items():
    _CLASS_OF[[ord(c) for c in _characters]] = _number

_CUT = pa.struct([("n", pa.int64()), ("first", pa.int64()), ("second", pa.int64())])


def cut_texts(texts: list[str], draws: np.ndarray, unit: str) -> tuple[np.ndarray, np.ndarray]:
    """The number of units of each text, and the two character positions after which it is cut.

    ``draws`` holds two numbers per text.  Modulo the number of units plus one,
    the smaller one is how many units the prefix holds, the larger one how many
    prefix and middle hold.
    """
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), np.uint32)
    matrix = WaveletMatrix.of(_CLASS_OF[np.minimum(codes, len(_CLASS_OF) - 1)], 2)
    lengths = np.fromiter(map(len, texts), np.int64, len(texts))
    ends = np.cumsum(lengths)
    starts = ends - lengths
    ended = lambda at: sum(matrix.rank(c, at) for c in UNITS[unit])
    before = ended(starts)
    whole = ended(ends) - before
    # A text may go on after its last complete unit.
    units = whole + ((lengths > 0) & (ended(np.maximum(ends - 1, 0)) == whole + before))
    wanted = np.sort(draws % (units + 1)[:, None], axis=1)
    cuts = bisect_counts(lambda at: ended(at) - before[:, None], wanted, np.repeat(starts[:, None], 2, axis=1), np.repeat(ends[:, None], 2, axis=1))
    return units, cuts - starts[:, None]


def _draws(id_col: str, seed: int) -> list[Column]:
    """Four numbers below 2**32 from the document's id."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    return [F.conv(F.substring(digest, 1 + 8 * i, 8), 16, 10).cast("long") for i in range(4)]


def fill_in_middle(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", unit: str = "line", seed: int = 7,
    percent: int = 100, suffix_first_percent: int = 50, sentinels: tuple[str, str, str] = SENTINELS,
) -> DataFrame:
    """``docs`` with ``infill``: (n, form, prefix_chars, middle_chars, output).

    ``percent`` per cent of the texts are cut at two places drawn from their id;
    ``n`` is their number of units.  ``sentinels`` mark prefix, suffix and middle.
    Form ``psm`` gives prefix, suffix, middle; ``spm``, which
    ``suffix_first_percent`` per cent of the cut texts take, gives suffix,
    prefix, middle.  Form ``plain`` leaves the text as it is: for texts not drawn,
    empty ones and those that contain a sentinel.  Null texts count as empty.
    Rows that repeat an id are cut by the same draws; a null id counts as ``''``.
    """
    python_workers_import_logtally(docs.sparkSession)

    @F.arrow_udf("n long, first long, second long")
    def cut(texts: pa.Array, first: pa.Array, second: pa.Array) -> pa.Array:
        draws = np.column_stack([first.to_numpy(zero_copy_only=False), second.to_numpy(zero_copy_only=False)])
        found, held, begin, size = [], [], 0, 0
        for i, text in enumerate(texts):
            held.append(text.as_py())
            size += len(held[-1])
            if size >= _CHARACTERS or i == len(texts) - 1:
                units, cuts = cut_texts(held, draws[begin : i + 1], unit)
                found.append(np.column_stack([units, cuts]))
                held, begin, size = [], i + 1, 0
        columns = np.concatenate([np.zeros((0, 3), np.int64), *found])
        return pa.StructArray.from_arrays([pa.array(np.ascontiguousarray(c), pa.int64()) for c in columns.T], fields=list(_CUT))

    text, cuts = F.coalesce(F.col(text_col), F.lit("")), F.col("__cut")
    p, s, m = map(F.lit, sentinels)
    first, second, kind, order = _draws(id_col, seed)
    marked = F.lit(False)
    for sentinel in sentinels:
        marked = marked | text.contains(sentinel)
    plain = (text == "") | marked | (kind % 100 >= percent)
    form = F.when(plain, "plain").when(order % 100 < suffix_first_percent, "spm").otherwise("psm")
    part = lambda start, length: F.substring(text, start.cast("int") + 1, length.cast("int"))
    prefix, middle = part(F.lit(0), cuts.first), part(cuts.first, cuts.second - cuts.first)
    suffix = part(cuts.second, F.char_length(text))
    cut_form = F.col("__form")
    output = F.when(cut_form == "plain", text).when(cut_form == "spm", F.concat(s, suffix, p, prefix, m, middle)).otherwise(F.concat(p, prefix, s, suffix, m, middle))
    infill = F.struct(
        cuts.n.alias("n"),
        cut_form.alias("form"),
        F.when(cut_form != "plain", cuts.first).alias("prefix_chars"),
        F.when(cut_form != "plain", cuts.second - cuts.first).alias("middle_chars"),
        output.alias("output"),
    )
    return docs.withColumns({"__cut": cut(text, first, second), "__form": form}).withColumn("infill", infill).drop("__cut", "__form")


def restored_text(output: Column, form: Column, sentinels: tuple[str, str, str] = SENTINELS) -> Column:
    """The document that an output of ``fill_in_middle`` was made from."""
    parts = F.split(output, "|".join(map(re.escape, sentinels)))
    whole = lambda *order: F.concat(*[F.get(parts, i) for i in order])
    return F.when(form == "plain", output).when(form == "spm", whole(2, 3, 1)).otherwise(whole(1, 3, 2))
