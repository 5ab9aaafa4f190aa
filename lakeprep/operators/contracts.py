"""Schema contracts for raw JSON records: conform, validate, profile and drift.

A contract is a short list of fields (name, position, data type, required flag, aliases). It is
read once from a contract table to build column expressions; the records themselves never leave
the executors. Every check is a JVM expression over the record, so validation runs inside
whole-stage code generation and each report is one partially aggregated ``groupBy``.

Rules (shared by every operator here):

* a payload that is not one well-formed JSON object (including any repeated key) is
  ``malformed`` and no other check applies;
* names are case-sensitive; a field is read under its own name when present and non-null, else
  under its aliases in order;
* a required field absent under every name is ``missing``; present but null everywhere is
  ``null``; a non-null value invalid for the declared type is ``type``;
* extra fields are drift, not violations.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeprep.functions import json as J

VIOLATION_TYPE = "array<struct<field:string,reason:string>>"


@dataclass(frozen=True)
class ContractField:
    name: str
    position: int
    data_type: str
    required: bool
    aliases: tuple[str, ...] = ()

    @property
    def names(self) -> tuple[str, ...]:
        return (self.name, *self.aliases)


@dataclass(frozen=True)
class Contract:
    name: str
    fields: tuple[ContractField, ...]

    @property
    def known_names(self) -> list[str]:
        out: list[str] = []
        for f in self.fields:
            out.extend(n for n in f.names if n not in out)
        return out

    def spark_type(self, field: ContractField) -> str:
        return {"bigint": "bigint", "long": "bigint", "int": "bigint", "integer": "bigint",
                "double": "double", "float": "double", "date": "date", "string": "string"}[field.data_type.lower()]


def load_contract(contracts: DataFrame, name: str) -> Contract:
    """Read one contract's fields from a contract table (contract, field, position, ...).

    A contract's fields are brought to the driver, where the expressions are built.
    """
    rows_df = contracts.filter(F.col("contract") == name).select(
        "field", "position", "data_type", "required", "aliases").dropDuplicates(["field"])
    rows = rows_df.collect()
    if not rows:
        raise ValueError(f"contract {name!r} not found")
    fields = tuple(
        ContractField(r["field"], int(r["position"]), r["data_type"], bool(r["required"]),
                      tuple(a for a in (r["aliases"] or []) if a is not None and a != r["field"]))
        for r in sorted(rows, key=lambda r: (r["position"], r["field"]))
    )
    return Contract(name, fields)


# --------------------------------------------------------------------------- parsing

_WF, _V, _M = "__wf", "__v", "__m"


def with_parsed(raw: DataFrame, payload_col: str = "payload") -> DataFrame:
    """Add hidden parse columns: well-formed flag, variant and key->text map."""
    p = F.col(payload_col)
    whole = J.holds_one_value(F.col("__parsed"), p) & F.coalesce(p.rlike(r"^[ \t\r\n]*\{"), F.lit(False))
    return (raw.withColumn("__parsed", J.parsed_once(p))
            .withColumn(_WF, whole)
            .withColumn(_V, F.when(F.col(_WF), F.col("__parsed")[0])).drop("__parsed")
            .withColumn(_M, F.when(F.col(_WF), J.text_map(p))))


@dataclass
class _Resolved:
    present: Column      # present under some name
    text: Column         # text of the chosen (first non-null) value
    kind: Column         # JSON type of the chosen value
    found_as: Column     # name the chosen value was read under
    valid: Column        # chosen value valid for the data type
    value: Column        # typed value (null when invalid or absent)


def _with_resolved(parsed: DataFrame, contract: Contract) -> DataFrame:
    """Add hidden per-field columns (see :class:`_Resolved`) in staged projections.

    Each stage computes a value once and later stages refer to it by name, so a field's
    variant lookup and type test run once per record instead of once per use.
    """
    m, v = F.col(_M), F.col(_V)
    lookups = []
    for i, f in enumerate(contract.fields):
        for j, name in enumerate(f.names):
            lookups += [F.try_variant_get(v, J.variant_path(name), "variant").alias(f"__vv{i}_{j}"),
                        F.try_element_at(m, F.lit(name)).alias(f"__mt{i}_{j}"),
                        F.coalesce(F.map_contains_key(m, F.lit(name)), F.lit(False)).alias(f"__in{i}_{j}")]
    df = parsed.select("*", *lookups)
    df = df.select("*", *[J.value_text(F.col(f"__vv{i}_{j}"), F.col(f"__mt{i}_{j}")).alias(f"__tx{i}_{j}")
                          for i, f in enumerate(contract.fields) for j in range(len(f.names))])
    df = df.select("*", *[J.json_kind(F.col(f"__vv{i}_{j}"), F.col(f"__tx{i}_{j}")).alias(f"__kd{i}_{j}")
                          for i, f in enumerate(contract.fields) for j in range(len(f.names))])
    chosen = []
    for i, f in enumerate(contract.fields):
        n = len(f.names)
        texts = [F.col(f"__tx{i}_{j}") for j in range(n)]
        kind = F.lit(None).cast("string")
        found = F.lit(None).cast("string")
        # The first name (own name, then aliases in order) with a non-null value wins.
        for j in reversed(range(n)):
            kind = F.when(texts[j].isNotNull(), F.col(f"__kd{i}_{j}")).otherwise(kind)
            found = F.when(texts[j].isNotNull(), F.lit(f.names[j])).otherwise(found)
        present = F.lit(False)
        for j in range(n):
            present = present | F.col(f"__in{i}_{j}")
        chosen += [F.coalesce(*texts).alias(f"__text{i}") if n > 1 else texts[0].alias(f"__text{i}"),
                   kind.alias(f"__kind{i}"), found.alias(f"__found{i}"), present.alias(f"__present{i}")]
    df = df.select("*", *chosen)
    typed = []
    for i, f in enumerate(contract.fields):
        valid, value = J.typed_value(F.col(f"__kind{i}"), F.col(f"__text{i}"), f.data_type)
        typed += [valid.alias(f"__valid{i}"), value.alias(f"__value{i}")]
    return df.select("*", *typed)


def _resolved(i: int) -> _Resolved:
    return _Resolved(F.col(f"__present{i}"), F.col(f"__text{i}"), F.col(f"__kind{i}"),
                     F.col(f"__found{i}"), F.col(f"__valid{i}"), F.col(f"__value{i}"))


def _evaluate_once(df: DataFrame, keep: list[str], cols: list[Column]) -> DataFrame:
    """Select ``keep`` plus ``cols``, computed in a generator step.

    A later filter on one of ``cols`` (such as ``is_valid``) is otherwise pushed below the
    staged projections and rewritten with every hidden column inlined, which would re-parse
    each record once per reference. A filter cannot pass below a generator on the columns it
    generates, so the checks run once per record and the filter applies to their result.
    """
    return df.select(*keep, F.inline(F.array(F.struct(*cols))))


def _violations(contract: Contract) -> Column:
    items = []
    for i, f in enumerate(contract.fields):
        r = _resolved(i)
        reason = F.when(F.lit(f.required) & ~r.present, "missing") \
            .when(F.lit(f.required) & r.text.isNull(), "null") \
            .when(r.text.isNotNull() & ~r.valid, "type")
        items.append(F.when(reason.isNotNull(), F.struct(F.lit(f.name).alias("field"), reason.alias("reason"))))
    malformed = F.array(F.struct(F.lit(None).cast("string").alias("field"), F.lit("malformed").alias("reason")))
    checked = F.filter(F.array(*items), lambda x: x.isNotNull()) if items else F.array()
    return F.when(~F.col(_WF), malformed).otherwise(checked).cast(VIOLATION_TYPE)


# --------------------------------------------------------------------------- operators

def conform(raw: DataFrame, contract: Contract, keep: list[str] | None = None,
            payload_col: str = "payload") -> DataFrame:
    """Project records onto the contract's names and types, resolving aliases.

    Returns ``keep`` columns followed by one typed column per contract field. A value that is
    invalid for its type, and every field of a malformed record, is null.
    """
    keep = list(keep) if keep is not None else [c for c in raw.columns if c != payload_col]
    parsed = _with_resolved(with_parsed(raw, payload_col), contract)
    cols = [F.when(F.col(_WF), _resolved(i).value).cast(contract.spark_type(f)).alias(f.name)
            for i, f in enumerate(contract.fields)]
    return _evaluate_once(parsed, keep, cols)


def validate(raw: DataFrame, contract: Contract, payload_col: str = "payload",
             with_values: bool = False) -> DataFrame:
    """Add ``violations`` (sorted by contract position) and ``is_valid`` to every record.

    With ``with_values`` the typed contract columns are added too (prefixed ``c_``), so one pass
    yields both the quarantine and the accepted projection.
    """
    parsed = _with_resolved(with_parsed(raw, payload_col), contract)
    extra = [F.when(F.col(_WF), _resolved(i).value).cast(contract.spark_type(f)).alias("c_" + f.name)
             for i, f in enumerate(contract.fields)] if with_values else []
    checked = _evaluate_once(parsed, raw.columns, [_violations(contract).alias("violations"), *extra])
    return checked.withColumn("is_valid", F.size("violations") == 0)


def find_type_corruption(raw: DataFrame, contract: Contract, id_cols: list[str],
                         payload_col: str = "payload") -> DataFrame:
    """One row per present, non-null value that is invalid for its declared type."""
    parsed = _with_resolved(with_parsed(raw, payload_col).filter(F.col(_WF)), contract)
    items = []
    for i, f in enumerate(contract.fields):
        r = _resolved(i)
        items.append(F.when(r.text.isNotNull() & ~r.valid, F.struct(
            F.lit(f.name).alias("field"), r.found_as.alias("found_as"),
            F.lit(f.data_type).alias("data_type"), r.text.alias("raw_value"))))
    bad = F.filter(F.array(*items), lambda x: x.isNotNull())
    return (parsed.select(*[F.col(c) for c in id_cols], F.explode(bad).alias("b"))
            .select(*id_cols, "b.field", "b.found_as", "b.data_type", "b.raw_value"))


def _entries(parsed: DataFrame) -> Column:
    """Array of (key, json_type) for every top-level key of a well-formed record."""
    as_map = F.try_variant_get(F.col(_V), "$", "map<string,variant>")
    return F.transform(F.map_entries(as_map), lambda e: F.struct(
        e["key"].alias("field"),
        J.json_kind(e["value"], F.try_element_at(F.col(_M), e["key"])).alias("json_type")))


def profile_schema(raw: DataFrame, by: list[str], payload_col: str = "payload") -> DataFrame:
    """Observed top-level fields per group with their JSON type and record counts.

    Only well-formed records count. ``n_source_records`` is the group's well-formed record count.
    """
    parsed = with_parsed(raw, payload_col).filter(F.col(_WF))
    total = F.struct(F.lit(None).cast("string").alias("field"), F.lit(None).cast("string").alias("json_type"))
    ev = parsed.select(*by, F.explode(F.array_union(F.array(total), F.array_distinct(_entries(parsed)))).alias("e"))
    agg = ev.groupBy(*by, F.col("e.field").alias("field"), F.col("e.json_type").alias("json_type")) \
        .agg(F.count(F.lit(1)).alias("n_records"))
    w = Window.partitionBy(*by)
    return (agg.withColumn("n_source_records", F.max(F.when(F.col("field").isNull(), F.col("n_records"))).over(w))
            .filter(F.col("field").isNotNull()))


def detect_drift(raw: DataFrame, contract: Contract, by: list[str], time_col: str | None = None,
                 payload_col: str = "payload") -> DataFrame:
    """Fields added, missing, renamed and retyped against a contract, per group.

    * ``added``: a key that is no contract name or alias (field = the key);
    * ``renamed``: a contract field carried under a declared alias (detail = alias);
    * ``retyped``: a non-null value, under the name or an alias, of a JSON type other than the
      field's natural one (detail = that type); a null is never retyped;
    * ``missing``: a required field absent under all names in some record, or an optional
      field that no record of the group has.

    ``n_records`` counts records showing the change (for ``missing``, records lacking the
    field). With ``time_col``, ``first_seen`` is the earliest time of such a record (null for
    an optional field that no record has).
    """
    parsed = with_parsed(raw, payload_col).filter(F.col(_WF))
    m, v = F.col(_M), F.col(_V)
    known = F.array(*[F.lit(n) for n in contract.known_names])

    def ev(change: str, field: Column, detail: Column, required: bool = True) -> Column:
        return F.struct(F.lit(change).alias("change"), field.cast("string").alias("field"),
                        detail.cast("string").alias("detail"), F.lit(required).alias("required"))

    none = F.lit(None).cast("string")
    events = [ev("__total__", none, none)]
    added = F.transform(F.filter(F.map_keys(m), lambda k: ~F.array_contains(known, k)),
                        lambda k: ev("added", k, none))
    for f in contract.fields:
        present = F.lit(False)
        for n in f.names:
            present = present | F.map_contains_key(m, F.lit(n))
        events.append(F.when(~present, ev("missing", F.lit(f.name), none, f.required)))
        for a in f.aliases:
            events.append(F.when(F.map_contains_key(m, F.lit(a)), ev("renamed", F.lit(f.name), F.lit(a))))
        natural = J.natural_kinds(f.data_type)
        for n in f.names:
            k = J.field_kind(v, m, n)
            events.append(F.when(k.isNotNull() & (k != "null") & ~k.isin(*natural),
                                 ev("retyped", F.lit(f.name), k)))
    all_events = F.array_distinct(F.concat(F.filter(F.array(*events), lambda x: x.isNotNull()), added))
    cols = [*by] + ([F.col(time_col).alias("__t")] if time_col else [])
    exploded = parsed.select(*cols, F.explode(all_events).alias("e"))
    aggs = [F.count(F.lit(1)).alias("n_records")]
    if time_col:
        aggs.append(F.min("__t").alias("first_seen"))
    grouped = exploded.groupBy(*by, F.col("e.change").alias("change"), F.col("e.field").alias("field"),
                               F.col("e.detail").alias("detail"), F.col("e.required").alias("required")).agg(*aggs)
    w = Window.partitionBy(*by)
    total = F.max(F.when(F.col("change") == "__total__", F.col("n_records"))).over(w)
    out = grouped.withColumn("__n", total).filter(
        (F.col("change") != "__total__")
        & ((F.col("change") != "missing") | F.col("required") | (F.col("n_records") == F.col("__n"))))
    if time_col:
        out = out.withColumn("first_seen", F.when((F.col("change") == "missing") & ~F.col("required"),
                                                  F.lit(None)).otherwise(F.col("first_seen")))
    keep = [*by, "change", "field", "detail", "n_records"] + (["first_seen"] if time_col else [])
    return out.select(*keep)


def violation_counts(validated: DataFrame, by: list[str]) -> DataFrame:
    """Per group: records, valid records and records with each violation reason."""
    def has(reason: str) -> Column:
        return F.exists("violations", lambda x: x["reason"] == reason)
    return validated.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_records"),
        F.count_if(F.col("is_valid")).alias("n_valid"),
        F.count_if(has("malformed")).alias("n_malformed"),
        F.count_if(has("missing")).alias("n_missing"),
        F.count_if(has("null")).alias("n_null"),
        F.count_if(has("type")).alias("n_type"),
    )


def quality_report(validated: DataFrame, by: list[str], max_bad_ratio: float = 0.0) -> DataFrame:
    """Violation counts per group with ``bad_ratio`` and a ``passed`` flag."""
    counts = violation_counts(validated, by)
    bad = F.try_divide((F.col("n_records") - F.col("n_valid")).cast("double"), F.col("n_records").cast("double"))
    return counts.withColumn("bad_ratio", bad).withColumn("passed", F.col("bad_ratio") <= F.lit(max_bad_ratio))


class QualityGateError(RuntimeError):
    """Raised by :func:`enforce` when a group fails its quality threshold."""


def enforce(report: DataFrame, group_cols: list[str]) -> DataFrame:
    """Fail the job when any group of a quality report did not pass; return the report."""
    failed = report.filter(~F.col("passed")).select(*group_cols).collect()
    if failed:
        names = ", ".join(str(tuple(r)) for r in failed)
        raise QualityGateError(f"quality gate failed for: {names}")
    return report
