"""The document store's filter language, compiled to one Spark boolean Column.

A filter is a JSON object (a Python ``dict``) of field conditions:

* ``{f: x}`` / ``{f: {"$eq": x}}``  type-strict equality; numbers compare as
  doubles, arrays and objects by deep equality (array order matters, object
  key order does not)
* ``{f: {"$gt": n}}``, ``{f: {"$lt": n}}``  strict bounds, numbers only
* ``{f: {"$like": p}}``  whole-string wildcard match (``%``, ``_``), ASCII
  case ignored, wildcards stop at line breaks, strings only
* ``{f: {"$in": [...]}}``  equal to any element
* ``{f: {}}``  the key is present, whatever its value
* ``{"$and": [...]}`` / ``{"$or": [...]}``  nestable conjunction / disjunction

Rules kept on purpose: a missing key fails every condition; field names are
literal and case-sensitive (``"a.b"`` is one key); ``$or`` ignores all its
sibling keys and ``$and`` ignores the other siblings; an object condition is
always a set of operators and an unknown operator is false; a filter that is
not an object, or ``$and``/``$or`` with a non-list, matches nothing.

Two document forms are supported.  The schemaless form has a ``doc`` column
of type ``variant`` (see :mod:`auditlake.sources.documents`); the typed form
is any DataFrame whose top-level columns are the fields, where SQL NULL
stands for a missing key.
"""

from __future__ import annotations

import json
import warnings
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

OPERATORS = ("$eq", "$gt", "$lt", "$like", "$in")
DOC_COLUMN = "doc"


class FilterWarning(UserWarning):
    """A filter part that is ignored or can never match."""


def _is_number(v: Any) -> bool:
    return isinstance(v, (int, float)) and not isinstance(v, bool)


def like_to_regex(pattern: str) -> str:
    """Anchored Java regex for a ``$like`` pattern (ASCII case-insensitive)."""
    out = ["(?i)\\A"]
    for ch in pattern:
        if ch == "%":
            out.append("[^\\n\\r]*")
        elif ch == "_":
            out.append("[^\\n\\r]")
        elif ch.isascii() and ch.isalnum():
            out.append(ch)
        elif ch.isascii() and ch.isprintable() and ch != " ":
            out.append("\\" + ch)
        else:
            out.append("\\x{%x}" % ord(ch))
    out.append("\\z")
    return "".join(out)


def canonical_json(c: Column) -> Column:
    """JSON text of a variant with sorted keys and numbers in one notation."""
    return F.to_json(F.parse_json(F.to_json(c)))


def _literal_canonical(value: Any) -> Column:
    return canonical_json(F.parse_json(F.lit(json.dumps(value, ensure_ascii=False))))


class _Schemaless:
    """Conditions over a ``variant`` document column."""

    def __init__(self, doc: Column):
        self.doc = doc

    def field(self, key: str) -> Column:
        if '"' not in key and "\\" not in key:
            return F.variant_get(self.doc, '$["' + key + '"]', "variant")
        if "'" not in key and "\\" not in key:
            return F.variant_get(self.doc, "$['" + key + "']", "variant")
        return F.element_at(F.try_variant_get(self.doc, "$", "map<string,variant>"), F.lit(key))

    @staticmethod
    def _kind(x: Column) -> Column:
        return F.schema_of_variant(x)

    def is_number(self, x: Column) -> Column:
        k = self._kind(x)
        return k.isin("BIGINT", "DOUBLE", "FLOAT") | k.startswith("DECIMAL")

    def exists(self, x: Column) -> Column:
        return x.isNotNull()

    def eq(self, x: Column, value: Any) -> Column:
        if value is None:
            return F.coalesce(F.is_variant_null(x), F.lit(False)) & x.isNotNull()
        if isinstance(value, bool):
            return (self._kind(x) == "BOOLEAN") & (F.try_variant_get(x, "$", "boolean") == F.lit(value))
        if _is_number(value):
            return self.is_number(x) & (F.try_variant_get(x, "$", "double") == F.lit(float(value)))
        if isinstance(value, str):
            return (self._kind(x) == "STRING") & (F.try_variant_get(x, "$", "string") == F.lit(value))
        if isinstance(value, (list, dict)):
            return canonical_json(x) == _literal_canonical(value)
        return F.lit(False)

    def gt(self, x: Column, n: float) -> Column:
        return self.is_number(x) & (F.try_variant_get(x, "$", "double") > F.lit(float(n)))

    def lt(self, x: Column, n: float) -> Column:
        return self.is_number(x) & (F.try_variant_get(x, "$", "double") < F.lit(float(n)))

    def like(self, x: Column, pattern: str) -> Column:
        return (self._kind(x) == "STRING") & F.try_variant_get(x, "$", "string").rlike(like_to_regex(pattern))


class _Typed:
    """Conditions over ordinary top-level columns; SQL NULL means a missing key."""

    def __init__(self, schema: T.StructType):
        self.types = {f.name: f.dataType for f in schema.fields}

    def field(self, key: str) -> Column | None:
        if key not in self.types:
            return None
        return F.col("`" + key.replace("`", "``") + "`")

    def _type(self, key: str):
        return self.types[key]

    def exists(self, x: Column) -> Column:
        return x.isNotNull()

    def eq_typed(self, x: Column, dtype, value: Any) -> Column:
        numeric = isinstance(dtype, T.NumericType)
        if value is None:
            return F.lit(False)
        if isinstance(value, bool):
            return x == F.lit(value) if isinstance(dtype, T.BooleanType) else F.lit(False)
        if _is_number(value):
            if not numeric:
                return F.lit(False)
            if isinstance(dtype, T.IntegralType):
                if float(value).is_integer() and abs(value) < 2**63:
                    return x == F.lit(int(value))
                return F.lit(False)
            return x.cast("double") == F.lit(float(value))
        if isinstance(value, str):
            return x == F.lit(value) if isinstance(dtype, T.StringType) else F.lit(False)
        if isinstance(value, (list, dict)):
            if isinstance(dtype, (T.ArrayType, T.StructType, T.MapType)):
                return canonical_json(F.parse_json(F.to_json(x))) == _literal_canonical(value)
            return F.lit(False)
        return F.lit(False)

    def gt(self, x: Column, dtype, n: float) -> Column:
        if not isinstance(dtype, T.NumericType):
            return F.lit(False)
        return x > F.lit(n)

    def lt(self, x: Column, dtype, n: float) -> Column:
        if not isinstance(dtype, T.NumericType):
            return F.lit(False)
        return x < F.lit(n)

    def like(self, x: Column, dtype, pattern: str) -> Column:
        if not isinstance(dtype, T.StringType):
            return F.lit(False)
        return x.rlike(like_to_regex(pattern))


def _and(parts: list[Column]) -> Column:
    if not parts:
        return F.lit(True)
    out = parts[0]
    for p in parts[1:]:
        out = out & p
    return out


def _or(parts: list[Column]) -> Column:
    if not parts:
        return F.lit(False)
    out = parts[0]
    for p in parts[1:]:
        out = out | p
    return out


class _Compiler:
    def __init__(self, form):
        self.form = form
        self.typed = isinstance(form, _Typed)

    def compile(self, flt: Any) -> Column:
        if not isinstance(flt, dict):
            return F.lit(False)
        if "$or" in flt:
            if len(flt) > 1:
                warnings.warn(
                    "keys beside $or are ignored: " + ", ".join(sorted(k for k in flt if k != "$or")),
                    FilterWarning,
                    stacklevel=3,
                )
            return self._logical(flt["$or"], _or)
        if "$and" in flt:
            if len(flt) > 1:
                warnings.warn(
                    "keys beside $and are ignored: " + ", ".join(sorted(k for k in flt if k != "$and")),
                    FilterWarning,
                    stacklevel=3,
                )
            return self._logical(flt["$and"], _and)
        return _and([self._condition(k, v) for k, v in flt.items()])

    def _logical(self, items: Any, combine) -> Column:
        if not isinstance(items, list):
            return F.lit(False)
        return combine([self.compile(i) for i in items])

    def _condition(self, key: str, cond: Any) -> Column:
        x = self.form.field(key)
        if x is None:
            return F.lit(False)
        if isinstance(cond, dict):
            if not cond:
                return self.form.exists(x)
            return _and([self._operator(key, x, op, arg) for op, arg in cond.items()])
        return self._eq(key, x, cond)

    def _eq(self, key: str, x: Column, value: Any) -> Column:
        if self.typed:
            return self.form.eq_typed(x, self.form._type(key), value)
        return self.form.eq(x, value)

    def _operator(self, key: str, x: Column, op: str, arg: Any) -> Column:
        if op not in OPERATORS:
            warnings.warn(
                f"unknown operator {op!r} on field {key!r} matches nothing", FilterWarning, stacklevel=4
            )
            return F.lit(False)
        if op == "$eq":
            return self._eq(key, x, arg)
        if op in ("$gt", "$lt"):
            if not _is_number(arg):
                return F.lit(False)
            if self.typed:
                dtype = self.form._type(key)
                return self.form.gt(x, dtype, arg) if op == "$gt" else self.form.lt(x, dtype, arg)
            return self.form.gt(x, arg) if op == "$gt" else self.form.lt(x, arg)
        if op == "$like":
            if not isinstance(arg, str):
                return F.lit(False)
            if self.typed:
                return self.form.like(x, self.form._type(key), arg)
            return self.form.like(x, arg)
        if op == "$in":
            if not isinstance(arg, list) or not arg:
                return F.lit(False)
            if self.typed and all(isinstance(a, str) for a in arg):
                dtype = self.form._type(key)
                return x.isin(*arg) if isinstance(dtype, T.StringType) else F.lit(False)
            return _or([self._eq(key, x, a) for a in arg])
        return F.lit(False)


def compile_filter(flt: Any, df: DataFrame) -> Column:
    """The boolean Column of filter ``flt`` over documents ``df``.

    ``df`` is in the schemaless form when it has a ``variant`` column named
    ``doc``, otherwise in the typed form.  The Column is false (never null)
    only where the filter says so; SQL NULL from a missing typed field acts
    as false in ``DataFrame.filter``.
    """
    field = next((f for f in df.schema.fields if f.name == DOC_COLUMN), None)
    if field is not None and isinstance(field.dataType, T.VariantType):
        form = _Schemaless(F.col(DOC_COLUMN))
    else:
        form = _Typed(df.schema)
    return _Compiler(form).compile(flt)


def compile_document_filter(flt: Any, doc: Column) -> Column:
    """The boolean Column of filter ``flt`` over one parsed document, a ``variant``."""
    return _Compiler(_Schemaless(doc)).compile(flt)


def parse_filter(text: str) -> Any:
    """A filter given as JSON text."""
    return json.loads(text)
