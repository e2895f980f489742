"""Build streaming jobs by name. Each reads an input directory and writes to the warehouse."""

from linernotes.schemas.flat import ENTITIES
from linernotes.sources.staged import STAGED_ENTITIES
from linernotes.storage.warehouse import Warehouse
from linernotes.streaming import jobs
from linernotes.streaming.arrivals import read_text_stream, read_parquet_stream
from linernotes.streaming.sinks import Stream

STREAM_NAMES = (
    "artist_intake",
    "current_recordings",
    "recording_counts",
    "url_links",
    *(f"clean_{entity}" for entity in STAGED_ENTITIES),
)


def build_stream(warehouse: Warehouse, name: str, input_dir: str) -> Stream:
    """Build the named streaming job over the files that arrive in ``input_dir``.

    ``artist_intake`` reads JSON lines, and the others read Parquet files of staged rows.
    """
    if name not in STREAM_NAMES:
        raise ValueError(f"There is no streaming job {name!r}.")
    spark = warehouse.spark
    output_dir = warehouse.stream_folder(name)

    def read_entity_stream(entity: str):
        return read_parquet_stream(spark, input_dir, ENTITIES[entity].staged_schema)

    match name:
        case "artist_intake":
            return jobs.artist_intake(read_text_stream(spark, input_dir), output_dir)
        case "current_recordings":
            return jobs.current_recordings(read_entity_stream("recording"), output_dir)
        case "recording_counts":
            return jobs.recording_counts(read_entity_stream("recording"), output_dir)
        case "url_links":
            staging = warehouse.nested_staging
            artists_df = staging.table("artist_clean")
            labels_df = staging.table("label_clean")
            return jobs.url_links(
                read_entity_stream("url"), artists_df, labels_df, output_dir
            )
    entity = name.removeprefix("clean_")
    return jobs.build_cleaning_stream(entity, read_entity_stream(entity), output_dir)
