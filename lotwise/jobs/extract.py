"""Extract stage: unpack a directory of ZIP archives."""

from pyspark.sql import DataFrame, SparkSession

from lotwise.sources.archives import ArchiveFolder
from lotwise.sources.tables import write_table

# Paths relative to the output directory.
FILES_DIR = "files"
MANIFEST_DIR = "manifest"
CORRUPT_ARCHIVES_DIR = "corrupt_archives"


def run_extract(spark: SparkSession, input_dir: str, output_dir: str) -> DataFrame:
    """Extract each valid archive into its own directory and report corrupt ones with their errors.

    Returns the stored manifest, which lists every extracted file and every archive that produced
    no files. Afterwards ``FILES_DIR`` contains exactly those files, regardless of previous runs.
    """
    return extract_archives(list_archives(spark, input_dir, output_dir), output_dir)


def list_archives(
    spark: SparkSession, input_dir: str, output_dir: str
) -> ArchiveFolder:
    """List the archives in ``input_dir``. Corrupt ones will be reported under ``output_dir``."""
    return ArchiveFolder(
        spark, input_dir, report_path=f"{output_dir}/{CORRUPT_ARCHIVES_DIR}"
    )


def extract_archives(archives: ArchiveFolder, output_dir: str) -> DataFrame:
    """Extract previously listed archives and return the stored manifest. See ``run_extract``."""
    return write_table(
        archives.unpack(output_dir, FILES_DIR), f"{output_dir}/{MANIFEST_DIR}"
    )
