"""Normalize chat records with different schemas to canonical turns, using only built-in functions.

A record's fingerprint is a hash of its populated nested field paths. Each fingerprint maps to a
``Layout``, which declares how to extract the turns. A single table or JSON Lines directory can
therefore mix prompts, instructions and message lists, and a new format only needs a new ``Layout``.
"""

import hashlib
from collections.abc import Iterator, Sequence, Set
from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, StructType

TURNS_SCHEMA = "array<struct<turn: long, role: string, text: string>>"

# Maps alternative role names found in message lists to the canonical roles.
ROLE_ALIASES = {
    "human": "user",
    "gpt": "assistant",
    "bot": "assistant",
    "model": "assistant",
}


@dataclass(frozen=True)
class FieldTurnSource:
    """Builds one turn with a fixed ``role`` by joining the fields at ``paths`` with a blank line."""

    role: str
    paths: tuple[str, ...]

    def turns(self, schema_paths: Set[str]) -> Column:
        """Return an array containing the turn, or null if all of its fields are null."""
        fields = [_get_string_field(path, schema_paths) for path in self.paths]
        text = F.concat_ws("\n\n", *(F.nullif(field, F.lit("")) for field in fields))
        turn = _build_turn_struct(F.lit(None), F.lit(self.role), text)
        return F.when(F.isnotnull(F.coalesce(*fields)), F.array(turn))


@dataclass(frozen=True)
class MessageListTurnSource:
    """Builds one turn per element of the array at ``path``, from its ``role`` and ``text`` fields."""

    path: str
    role: str
    text: str

    @property
    def paths(self) -> tuple[str, str]:
        """The nested paths of the role and text fields."""
        return f"{self.path}[].{self.role}", f"{self.path}[].{self.text}"

    def turns(self, schema_paths: Set[str]) -> Column:
        """Return the turns, with roles normalized using ``ROLE_ALIASES``."""
        alias_map = F.create_map(
            *(F.lit(name) for pair in ROLE_ALIASES.items() for name in pair)
        )

        def build_turn(role: Column, text: Column) -> Column:
            return _build_turn_struct(
                F.lit(None), F.coalesce(alias_map[F.lower(role)], F.lower(role)), text
            )

        return F.zip_with(*map(_path_to_column, self.paths), build_turn)


@dataclass(frozen=True)
class RowTurnSource:
    """Treats the record as a single turn whose number, role and text are at ``paths``."""

    paths: tuple[str, str, str]

    def turns(self, schema_paths: Set[str]) -> Column:
        """Return an array containing the record's single turn."""
        return F.array(
            _build_turn_struct(
                *(_get_string_field(path, schema_paths) for path in self.paths)
            )
        )


@dataclass(frozen=True)
class Layout:
    """A record format, defined by its identifying field paths and its ordered turn sources."""

    name: str
    identified_by: tuple[str, ...]
    parts: tuple[FieldTurnSource | MessageListTurnSource | RowTurnSource, ...]


SYSTEM_TURN_SOURCE = FieldTurnSource("system", ("system",))
LAYOUTS = (
    Layout("turn_rows", ("role", "text"), (RowTurnSource(("turn", "role", "text")),)),
    Layout(
        "messages",
        ("messages[].role", "messages[].content"),
        (SYSTEM_TURN_SOURCE, MessageListTurnSource("messages", "role", "content")),
    ),
    Layout(
        "speaker_list",
        ("conversations[].from", "conversations[].value"),
        (SYSTEM_TURN_SOURCE, MessageListTurnSource("conversations", "from", "value")),
    ),
    Layout(
        "instruction",
        ("instruction", "output"),
        (
            SYSTEM_TURN_SOURCE,
            FieldTurnSource("user", ("instruction", "input")),
            FieldTurnSource("assistant", ("output",)),
        ),
    ),
    Layout(
        "prompt_completion",
        ("prompt", "completion"),
        (
            SYSTEM_TURN_SOURCE,
            FieldTurnSource("user", ("prompt",)),
            FieldTurnSource("assistant", ("completion",)),
        ),
    ),
    Layout(
        "prompt_response",
        ("prompt", "response"),
        (
            SYSTEM_TURN_SOURCE,
            FieldTurnSource("user", ("prompt",)),
            FieldTurnSource("assistant", ("response",)),
        ),
    ),
)


def normalize_turns(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Explode records into one row per turn, with ``conv_id``, ``turn``, ``role`` and ``text``.

    Null roles and texts become empty strings. Layouts without turn numbers are numbered by position
    within the record. Records that match no layout are dropped; ``build_fingerprint_report`` counts
    them.
    """
    schema_paths = set(_iter_leaf_paths(records.schema))
    layout_cases = []
    for layout, fingerprints in _group_fingerprints_by_layout(
        layouts, schema_paths
    ).items():
        turns = F.flatten(
            F.array_compact(
                F.array(*(source.turns(schema_paths) for source in layout.parts))
            )
        )
        if not any(isinstance(source, RowTurnSource) for source in layout.parts):
            turns = F.transform(
                turns,
                lambda turn, index: _build_turn_struct(index, turn.role, turn.text),
            )
        layout_cases.append(
            F.when(
                _compute_fingerprint(layouts, schema_paths).isin(fingerprints), turns
            )
        )
    return records.select(
        "conv_id", F.inline(F.coalesce(*layout_cases, F.lit(None).cast(TURNS_SCHEMA)))
    )


def build_fingerprint_report(
    records: DataFrame, layouts: Sequence[Layout] = LAYOUTS
) -> DataFrame:
    """Return each ``fingerprint`` with its ``paths``, ``n_records`` and matched ``layout`` (or null)."""
    schema_paths = set(_iter_leaf_paths(records.schema))
    counts_df = records.groupBy(
        _compute_fingerprint(layouts, schema_paths).alias("fingerprint"),
        _concat_populated_paths(layouts, schema_paths).alias("paths"),
    ).agg(F.count("*").alias("n_records"))
    layout_cases = [
        F.when(F.col("fingerprint").isin(fingerprints), layout.name)
        for layout, fingerprints in _group_fingerprints_by_layout(
            layouts, schema_paths
        ).items()
    ]
    return counts_df.withColumn(
        "layout", F.coalesce(*layout_cases, F.lit(None).cast("string"))
    )


def _iter_leaf_paths(data_type: DataType, prefix: str = "") -> Iterator[str]:
    """Yield the leaf field paths of a schema, such as ``messages[].role``."""
    if isinstance(data_type, StructType):
        for field in data_type:
            if "." not in field.name:
                yield from _iter_leaf_paths(
                    field.dataType, f"{prefix}.{field.name}".lstrip(".")
                )
    elif isinstance(data_type, ArrayType):
        yield from _iter_leaf_paths(data_type.elementType, f"{prefix}[]")
    else:
        yield prefix


def _get_identifying_paths(
    layouts: Sequence[Layout], schema_paths: Set[str]
) -> list[str]:
    return sorted(
        schema_paths & {path for layout in layouts for path in layout.identified_by}
    )


def _concat_populated_paths(
    layouts: Sequence[Layout], schema_paths: Set[str]
) -> Column:
    """Return a record's non-null identifying paths as a comma-separated string."""

    def has_value(path: str) -> Column:
        return (
            F.exists(_path_to_column(path), F.isnotnull)
            if "[]" in path
            else F.isnotnull(path)
        )

    return F.concat_ws(
        ",",
        *(
            F.when(has_value(field_path), field_path)
            for field_path in _get_identifying_paths(layouts, schema_paths)
        ),
    )


def _compute_fingerprint(layouts: Sequence[Layout], schema_paths: Set[str]) -> Column:
    return F.md5(_concat_populated_paths(layouts, schema_paths))


def _group_fingerprints_by_layout(
    layouts: Sequence[Layout], schema_paths: Set[str]
) -> dict[Layout, list[str]]:
    """Assign every fingerprint the schema allows to the layout with the most populated paths.

    Ties go to the earlier layout. A record that populates none of the layouts' identifying paths is
    unmatched, unless only one layout is compatible with the schema.
    """
    candidate_layouts = [
        layout for layout in layouts if schema_paths >= set(layout.identified_by)
    ]
    paths = _get_identifying_paths(layouts, schema_paths)
    fingerprints_by_layout = {}
    for populated_paths in (
        subset for size in range(len(paths) + 1) for subset in combinations(paths, size)
    ):
        match_counts = [
            len(set(populated_paths) & set(layout.identified_by))
            for layout in candidate_layouts
        ]
        if any(match_counts) or len(candidate_layouts) == 1:
            fingerprint = hashlib.md5(",".join(populated_paths).encode()).hexdigest()
            fingerprints_by_layout.setdefault(
                candidate_layouts[match_counts.index(max(match_counts))], []
            ).append(fingerprint)
    return fingerprints_by_layout


def _path_to_column(path: str) -> Column:
    return F.col(path.replace("[]", ""))


def _get_string_field(path: str, schema_paths: Set[str]) -> Column:
    return (_path_to_column(path) if path in schema_paths else F.lit(None)).cast(
        "string"
    )


def _build_turn_struct(turn_number: Column, role: Column, text: Column) -> Column:
    role, text = (F.coalesce(value.cast("string"), F.lit("")) for value in (role, text))
    return F.struct(
        turn_number.try_cast("long").alias("turn"),
        role.alias("role"),
        text.alias("text"),
    )
