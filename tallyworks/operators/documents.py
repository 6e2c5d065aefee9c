"""Queries on nested documents by dotted paths, such as `address.country` or `reviews.comments`.

A path may lead through lists. A condition on such a path holds if it holds for any element. Typed columns
cannot tell a missing field from a null one, so both count as null.
"""

from collections.abc import Callable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType

from tallyworks.functions.arrays import any_element
from tallyworks.functions.text import matches_ignoring_case

Test = Callable[[Column], Column]


def regex_predicate(pattern: str) -> Test:
    """Return a predicate that checks whether a string contains a case-insensitive match for `pattern`."""
    return lambda text: matches_ignoring_case(text, pattern)


def find(documents: DataFrame, conditions: Mapping[str, Any]) -> DataFrame:
    """Return the documents that match all conditions, without duplicating rows.

    `conditions` maps each path to an expected value or to a predicate (a function from Column to Column).
    """
    for path, condition in conditions.items():
        predicate = condition if callable(condition) else _equality_predicate(condition)
        root, *subpath = path.split(".")
        documents = documents.filter(
            _matches_at_path(
                F.col(root), documents.schema[root].dataType, subpath, predicate
            )
        )
    return documents


def project(documents: DataFrame, *paths: str) -> DataFrame:
    """Select only the given paths, preserving nesting, array order, null structs and null elements."""
    paths_by_root = _group_paths_by_root([path.split(".") for path in paths])
    return documents.select(
        [
            _project_value(
                F.col(root), documents.schema[root].dataType, subpaths
            ).alias(root)
            for root, subpaths in paths_by_root.items()
        ]
    )


def extract_path_values(documents: DataFrame, path: str, output_col: str) -> DataFrame:
    """Return one row per non-null value at `path`, exploding any arrays."""
    root, *subpath = path.split(".")
    values = _explode_arrays(documents.select(F.col(root).alias(output_col)))
    for segment in subpath:
        values = _explode_arrays(
            values.select(F.col(output_col)[segment].alias(output_col))
        )
    return values.filter(F.col(output_col).isNotNull())


def _equality_predicate(value: Any) -> Test:
    return lambda column: column.isNull() if value is None else column == value


def _matches_at_path(
    value: Column, data_type: DataType, path: list[str], predicate: Test
) -> Column:
    if (
        isinstance(data_type, ArrayType)
        and path
        and not isinstance(data_type.elementType, ArrayType)
    ):
        # Extract the field from the whole array so that nested schema pruning can skip the other fields.
        return _matches_at_path(
            value[path[0]],
            ArrayType(data_type.elementType[path[0]].dataType),
            path[1:],
            predicate,
        )
    if isinstance(data_type, ArrayType):
        return any_element(
            value,
            lambda element: _matches_at_path(
                element, data_type.elementType, path, predicate
            ),
        )
    if path:
        return _matches_at_path(
            value[path[0]], data_type[path[0]].dataType, path[1:], predicate
        )
    return predicate(value)


def _group_paths_by_root(paths: list[list[str]]) -> dict[str, list[list[str]]]:
    grouped: dict[str, list[list[str]]] = {}
    for root, *subpath in paths:
        grouped.setdefault(root, []).append(subpath)
    return grouped


def _project_value(
    value: Column, data_type: DataType, paths: list[list[str]]
) -> Column:
    if [] in paths:
        return value
    if isinstance(data_type, ArrayType):
        return F.transform(
            value, lambda element: _project_value(element, data_type.elementType, paths)
        )
    fields = [
        _project_value(value[name], data_type[name].dataType, subpaths).alias(name)
        for name, subpaths in _group_paths_by_root(paths).items()
    ]
    return F.when(value.isNotNull(), F.struct(*fields))


def _explode_arrays(df: DataFrame) -> DataFrame:
    (column,) = df.columns
    while isinstance(df.schema[column].dataType, ArrayType):
        df = df.select(F.explode(column).alias(column))
    return df
