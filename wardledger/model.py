"""Field and table definitions, including the constraints that Parquet does not enforce."""

from collections.abc import Iterable
from dataclasses import dataclass
from dataclasses import field as setting


@dataclass(frozen=True)
class Field:
    """A typed column.

    `json_key` is its name in an export file, `max_length` its character limit excluding trailing
    spaces, and `refers_to` the label of the table it references as a foreign key.
    """

    name: str
    data_type: str
    json_key: str | None = None
    max_length: int | None = None
    required: bool = False
    unique: bool = False
    refers_to: str | None = None

    @property
    def is_text(self) -> bool:
        return self.data_type == "string"


@dataclass(frozen=True)
class Table:
    """An insert-only table whose first field is its primary key.

    `label` is its name in reports and `name` is its directory name. With `assigned_key`, loads
    generate a surrogate key. With `stored_key_wins`, a row is skipped whenever its key already
    exists; otherwise it is skipped only if it matches an existing row on every column. Files are
    sorted by the lookup column that loads use: `sorted_by`, which defaults to the key.
    """

    label: str
    name: str
    fields: tuple[Field, ...]
    assigned_key: bool = False
    stored_key_wins: bool = False
    sorted_by: str | None = setting(default=None, compare=False)

    @property
    def lookup(self) -> str:
        return self.sorted_by or self.key

    @property
    def key(self) -> str:
        return self.fields[0].name

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def attributes(self) -> list[str]:
        """The non-key columns."""
        return self.columns[1:]

    @property
    def content(self) -> list[str]:
        """The columns that come from the source data, excluding any surrogate key."""
        return self.attributes if self.assigned_key else self.columns

    @property
    def foreign_keys(self) -> list[Field]:
        return [field for field in self.fields if field.refers_to]

    @property
    def schema(self) -> str:
        return to_ddl_schema(self.fields)


def to_ddl_schema(fields: Iterable[Field]) -> str:
    """Format the fields as a DDL schema string."""
    return ", ".join(f"{field.name} {field.data_type}" for field in fields)


def length_limits(fields: Iterable[Field]) -> dict[str, int]:
    """Return the maximum length of each field that defines one."""
    return {field.name: field.max_length for field in fields if field.max_length}
