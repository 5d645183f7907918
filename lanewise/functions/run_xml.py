"""Extract kit details from the XML document that an instrument writes for each run.

Spark's XPath functions parse the document once per path and fail the whole job on malformed XML.
This Arrow UDF parses each document once and returns null for malformed input.
"""

from xml.etree.ElementTree import Element, TreeBuilder
from xml.parsers import expat

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

VALID = "valid"
MISSING = "missing"
MALFORMED = "malformed"

_TEXT_FIELDS = ("cycle_kits", "recipes", "reagent_names")
_SPARK_TYPE = ", ".join(
    [*(f"{name} array<string>" for name in _TEXT_FIELDS), "reagents int"]
)
_ARROW_TYPE = pa.struct(
    [
        *((name, pa.list_(pa.string())) for name in _TEXT_FIELDS),
        ("reagents", pa.int32()),
    ]
)


def parse_run_parameters(xml: Column | str) -> Column:
    """Parse run parameters into a struct, or null if `xml` is not a single well-formed document.

    `cycle_kits` and `recipes` contain the text of every SbsCycleKit and RecipeVersion element.
    `reagent_names` contains every Name of a ConsumableInfo whose Type is Reagent, and `reagents`
    counts those ConsumableInfo elements. Elements are matched at any depth, in document order.
    """

    # Nested so that Spark serializes them by value and executors do not need the package installed.
    def get_direct_text(element: Element) -> str:
        text_nodes = [element.text, *(child.tail for child in element)]
        return " ".join(text for text in text_nodes if text)

    def parse_document(document: str | None) -> dict | None:
        if document is None:
            return None
        # Without namespace processing, element names match exactly as they are written.
        parser = expat.ParserCreate()
        builder = TreeBuilder()
        parser.StartElementHandler = builder.start
        parser.EndElementHandler = builder.end
        parser.CharacterDataHandler = builder.data
        try:
            parser.Parse(document, True)
        except expat.ExpatError:
            return None
        root = builder.close()
        reagents = [
            consumable
            for consumable in root.iter("ConsumableInfo")
            if any(
                get_direct_text(elem) == "Reagent"
                for elem in consumable.findall("Type")
            )
        ]
        names = {name for reagent in reagents for name in reagent.findall("Name")}
        return {
            "cycle_kits": [get_direct_text(kit) for kit in root.iter("SbsCycleKit")],
            "recipes": [
                get_direct_text(recipe) for recipe in root.iter("RecipeVersion")
            ],
            "reagent_names": [
                get_direct_text(name) for name in root.iter("Name") if name in names
            ],
            "reagents": len(reagents),
        }

    @F.arrow_udf(_SPARK_TYPE)
    def parse(documents: pa.Array) -> pa.Array:
        return pa.array(
            [parse_document(document.as_py()) for document in documents], _ARROW_TYPE
        )

    return parse(xml)


def document_status(xml: Column, parsed: Column) -> Column:
    """Classify a run's XML document as valid, missing or malformed."""
    return (
        F.when(xml.isNull(), MISSING).when(parsed.isNull(), MALFORMED).otherwise(VALID)
    )


def concat_element_texts(texts: Column) -> Column:
    """Join non-empty element texts with spaces; empty if none matched, null if unparsed."""
    return F.array_join(F.array_remove(texts, ""), " ")
