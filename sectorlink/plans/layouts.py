"""Layout definitions for the seven kinds of input file."""

from collections.abc import Callable
from dataclasses import dataclass, field
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F

from sectorlink.functions.logic import all_of, case_when
from sectorlink.functions.text import slugify
from sectorlink.sources.files import find_column_number


@dataclass(frozen=True)
class Layout:
    """The location of a file's data and the schema its header must match.

    ``columns`` are read from the file and resolved by ``name``, by ``position``, or by name if the
    header contains them all and by position otherwise (``either``). Each ``required`` name must
    occur exactly once after normalization with ``spelling``, and ``width`` is the expected number
    of header columns. A sheet with title rows is stored in full, with numbered columns.
    """

    columns: list[str]
    required: list[str] = field(default_factory=list)
    found_by: Literal["name", "position", "either"] = "name"
    spelling: Callable[[Column], Column] | None = None
    width: int | None = None
    skip_rows: int = 0
    footer_rows: int = 0

    @property
    def stored_whole(self) -> bool:
        """Whether the stored sheet includes its title, header and footer rows."""
        return self.skip_rows > 0

    @property
    def stored_columns(self) -> list[str]:
        """The names of the cell columns in the stored sheet."""
        numbered_columns = [
            f"c{position}" for position in range(1, len(self.columns) + 1)
        ]
        return numbered_columns if self.stored_whole else self.columns

    def respell(self, raw_names: Column) -> Column:
        """Normalize raw header names with the layout's ``spelling`` function, if any."""
        return F.transform(raw_names, self.spelling) if self.spelling else raw_names

    def accepts(self, header_names: Column) -> Column:
        """Check whether the normalized header names match the layout."""
        conditions = [
            F.lit(True) if self.width is None else F.size(header_names) == self.width
        ]
        if self.required:
            required_present = F.filter(
                header_names, lambda name: name.isin(self.required)
            )
            conditions.append(
                F.sort_array(required_present) == F.lit(sorted(self.required))
            )
        return all_of(conditions)

    def locate(self, header: Column, header_names: Column) -> Column:
        """Return the sheet column number for each of ``columns``, or null where it is missing."""
        by_position = F.slice(F.map_keys(header), 1, len(self.columns))
        if self.found_by == "position":
            return by_position
        by_name = F.transform(
            F.lit(self.columns),
            lambda name: find_column_number(header, header_names, name),
        )
        if self.found_by == "name":
            return by_name
        has_all_columns = F.size(F.array_except(F.lit(self.columns), header_names)) == 0
        return F.when(has_all_columns, by_name).otherwise(by_position)


_ACCOUNTS_COLUMNS = [
    "ativ_divulg",
    "descr_ativ_divulgacao",
    "secao_isic_rev_4_1",
    "resumo_cnae_2_0_ativ_divisao_2dig",
]
_GROUP_COLUMNS = ["cnae_secao", "cnae_divisao", "cnae_grupo", "cnae_grupo_descr"]

LONG_LAYOUT = Layout(
    ["cnae", "descr_cnae"], required=["cnae", "descr_cnae"], spelling=F.lower
)
WIDE_LAYOUT = Layout(
    [*_GROUP_COLUMNS, "cnae_classe", "cnae_subclasse", "cnae_subclasse_descr"],
    required=_GROUP_COLUMNS,
)
ACCOUNTS_LAYOUT = Layout(
    _ACCOUNTS_COLUMNS,
    required=_ACCOUNTS_COLUMNS,
    spelling=slugify,
    skip_rows=2,
    footer_rows=2,
)
BRIDGE_LAYOUT = Layout(
    ["isic", "isic_descr", "cnae", "mark", "cnae_descr", "isic_obs"],
    found_by="position",
    width=6,
    skip_rows=53,
)
PRODUCTS_LAYOUT = Layout(
    ["co_ncm", "co_unid", "no_ncm_por", "co_isic_classe"],
    required=["co_ncm", "no_ncm_por", "co_isic_classe"],
    spelling=F.lower,
)
CLASSES_LAYOUT = Layout(
    ["isic", "ocde_class"], required=["isic", "ocde_class"], width=2
)
MISSIONS_LAYOUT = Layout(["cnae", "missao", "hs"], found_by="either", spelling=F.lower)

LAYOUTS = {
    "long": LONG_LAYOUT,
    "wide": WIDE_LAYOUT,
    "accounts": ACCOUNTS_LAYOUT,
    "bridge": BRIDGE_LAYOUT,
    "products": PRODUCTS_LAYOUT,
    "classes": CLASSES_LAYOUT,
    "missions": MISSIONS_LAYOUT,
}

# The only file kind delivered as CSV, and the kinds required to build a crosswalk.
CSV_KIND = "products"
REQUIRED_KINDS = ["accounts", "bridge", "classes", "long", "wide"]


def layout_value_by_kind(
    get_value: Callable[[Layout], object], default: object = None
) -> Column:
    """Return the result of ``get_value`` for the layout of each row's ``file_kind``."""
    kind = F.col("file_kind")
    return case_when(
        ((kind == name, get_value(layout)) for name, layout in LAYOUTS.items()), default
    )


def skip_rows() -> Column:
    """Return the number of title rows for each row's ``file_kind``."""
    return layout_value_by_kind(lambda layout: layout.skip_rows, 0)


def footer_rows() -> Column:
    """Return the number of footer rows for each row's ``file_kind``."""
    return layout_value_by_kind(lambda layout: layout.footer_rows, 0)
