"""Extract listing fields from the text of a page's elements.

The site's CSS class names change often, so the rules match on text patterns. They operate on the
array within each row, so pages are never exploded or shuffled.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rentloom import vocabulary as words
from rentloom.functions.text import contains_any, label_by_keywords, or_default, strip

AGENCY_CODE = r"(?U)\A[A-Z]{2,5}-[A-Z]{2,5}-\d+\s*[-–]"
PRICE = r"(?U)[\d\s]DH"
PLACE_NAME = r"[\p{L}\p{N}\s_.'-]+"
DISTRICT_AND_CITY = rf"(?U)\A{PLACE_NAME},{PLACE_NAME}\z"
STOP_WORD = "|".join(words.LOCATION_STOP_WORDS)
TWO_LINES = r"(?U)\A[^\n]+\n\s*[^\n]+\z"

MIN_LOCATION_CHARS = 4
MAX_LINE_CHARS = 49
MAX_BOX_CHARS = 60


def with_page_fields(pages: DataFrame) -> DataFrame:
    """Replace ``elements`` with the ten scraped text fields. Missing fields are empty strings."""
    extracted = pages.withColumns(
        {
            "titre": _extract_title(),
            "prix": _extract_price(),
            "_place": _extract_location(),
            "_boxes": _boxes(),
        }
    )
    is_daily = contains_any(F.lower("titre"), words.DAILY_WORDS)
    return extracted.withColumns(
        {
            "prix_type": F.when(is_daily, words.DAILY).otherwise(words.MONTHLY),
            "quartier": strip(F.substring_index("_place", ",", 1)),
            "ville": strip(F.substring_index("_place", ",", -1)),
            **{field: _extract_attribute(field) for field in words.ATTRIBUTE_LABELS},
        }
    ).drop("elements", "_place", "_boxes")


def _matching_texts(
    tags: list[str], marker: str, max_length: int, pattern: str
) -> Column:
    """Return trimmed element texts that match the tags, length limit and pattern, in page order.

    Every match contains ``marker``, so prefiltering on it avoids trimming most elements.
    """
    candidates = F.filter(
        "elements", lambda elem: elem.txt.contains(marker) & elem.tag.isin(tags)
    )
    trimmed = F.transform(candidates, lambda elem: strip(elem.txt))
    return F.filter(
        trimmed, lambda text: (F.length(text) <= max_length) & text.rlike(pattern)
    )


def _extract_title() -> Column:
    heading = F.get(F.filter("elements", lambda elem: elem.tag == "h1"), 0)
    return strip(F.regexp_replace(strip(or_default(heading.txt)), AGENCY_CODE, ""))


def _extract_price() -> Column:
    """Extract the shortest text with an amount; longer matches describe deposits or charges."""

    def build_sort_key(text: Column, index: Column) -> Column:
        return F.struct(
            F.length(text).alias("length"), index.alias("place"), text.alias("txt")
        )

    amounts = _matching_texts(["span", "p"], "DH", MAX_LINE_CHARS, PRICE)
    return or_default(F.array_min(F.transform(amounts, build_sort_key)).txt)


def _extract_location() -> Column:
    def is_location(text: Column) -> Column:
        return (F.length(text) >= MIN_LOCATION_CHARS) & ~F.lower(text).rlike(STOP_WORD)

    candidates = _matching_texts(
        ["span", "p", "a"], ",", MAX_LINE_CHARS, DISTRICT_AND_CITY
    )
    return or_default(F.get(F.filter(candidates, is_location), 0))


def _boxes() -> Column:
    """Parse two-line attribute boxes (value above label) and map each label to a field name."""

    def parse_box(text: Column) -> Column:
        value = F.substring_index(text, "\n", 1)
        label = F.substring_index(text, "\n", -1)
        return F.struct(strip(value).alias("txt"), F.lower(label).alias("label"))

    def map_to_field(box: Column) -> Column:
        field = label_by_keywords(box.label, words.ATTRIBUTE_LABELS)
        return F.struct(box.txt.alias("txt"), field.alias("field"))

    boxes = _matching_texts(["span", "div", "p"], "\n", MAX_BOX_CHARS, TWO_LINES)
    return F.transform(F.transform(boxes, parse_box), map_to_field)


def _extract_attribute(field: str) -> Column:
    boxes = F.filter("_boxes", lambda box: box.field == field)
    return or_default(F.try_element_at(boxes, F.lit(-1)).txt)
