"""The diagram tool's CSV import format: directives, node lines, labels and styles."""

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from lineloom.schemas import STYLED_NODE_COLUMNS

# Diagram style settings, and the 16 header directives that pass them to the importer.
LABEL_TEMPLATE = "%name%<br><i>%type%</i>"
STYLE_TEMPLATE = "label;image=%image%;whiteSpace=wrap;html=1;rounded=1;fillColor=%fill%;horizontal=1;"
NODE_SPACING = 150
LEVEL_SPACING = 200
DIRECTIVES = (
    f"# label: {LABEL_TEMPLATE}",
    "#",
    f"# style: {STYLE_TEMPLATE}",
    "#",
    "# parentstyle: swimlane;whiteSpace=wrap;html=1;childLayout=stackLayout;horizontal=1;horizontalStack=1;"
    "resizeParent=1;resizeLast=0;collapsible=1;",
    "#",
    "# namespace: csvimport-",
    "#",
    '# connect: {"from": "parent", "to": "id", "invert": true, '
    '"style": "curved=1;endArrow=none;endFill=1;fontSize=11;"}',
    '# connect: {"from": "relatives", "to": "id", "style": "curved=1;fontSize=11;dashed=1;endArrow=none;"}',
    "#",
    "## layout: horizontalflow",
    f"# nodespacing: {NODE_SPACING}",
    f"# levelspacing: {LEVEL_SPACING}",
    "# edgespacing: 150",
    "# ignore: image,fill",
)

# Additional directives for diagrams with precomputed node positions.
POSITION_COLUMNS = ("x", "y")
POSITION_DIRECTIVES = ("# layout: none", "# left: x", "# top: y")


def _quote_csv_value(value: Column) -> Column:
    return F.concat(F.lit('"'), F.replace(value, F.lit('"'), F.lit('""')), F.lit('"'))


def diagram_line(columns: Sequence[str] = STYLED_NODE_COLUMNS) -> Column:
    """Format a node as a CSV import line, always quoting the id and replacing line breaks with spaces."""

    def format_field(column: str) -> Column:
        value = F.coalesce(F.col(column).cast("string"), F.lit(""))
        if column == "id":
            return _quote_csv_value(value)
        return F.when(
            value.contains(",") | value.contains('"'), _quote_csv_value(value)
        ).otherwise(value)

    line = F.concat_ws(",", *map(format_field, columns))
    return F.replace(F.replace(line, F.lit("\r"), F.lit(" ")), F.lit("\n"), F.lit(" "))


def csv_record(columns: Sequence[str] = STYLED_NODE_COLUMNS) -> Column:
    """Format a CSV record, preserving every character. Quote only values with a comma, quote or line break."""

    def format_field(column: str) -> Column:
        value = F.coalesce(F.col(column).cast("string"), F.lit(""))
        return F.when(value.rlike('[,"\r\n]'), _quote_csv_value(value)).otherwise(value)

    return F.concat_ws(",", *map(format_field, columns))


def fill_template(template: str) -> Column:
    """Replace each ``%column%`` placeholder with that column's value, or an empty string if it is null.

    Substitution is not recursive, so a value that looks like a placeholder is left unchanged.
    """
    parts = re.split(r"%(\w+)%", template)
    return F.concat_ws(
        "", *(F.col(part) if i % 2 else F.lit(part) for i, part in enumerate(parts))
    )
