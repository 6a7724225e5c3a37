"""Default category lexicon, used when a warehouse is created without one. Replace it with one that fits your market."""

from pyspark.sql import DataFrame, SparkSession

from cliplake import schemas
from cliplake.sources.tables import create_local_table

# English and Indonesian keywords for the five categories, listed in tie-breaking priority order.
KEYWORDS = {
    "education": "learn lesson study science history explained tutorial belajar pelajaran sekolah kuliah sejarah",
    "comedy": "funny joke prank sketch parody meme laugh lucu lawak komedi parodi ketawa",
    "food": "recipe cooking baking snack dinner restaurant tasty resep masak jajanan makanan kuliner",
    "technology": "gadget phone laptop software coding unboxing robot teknologi aplikasi komputer ponsel kamera",
    "lifestyle": "outfit skincare travel workout routine decor garden liburan rumah dekorasi olahraga tanaman",
}


def starter_lexicon(spark: SparkSession) -> DataFrame:
    rows = [
        (keyword, category, priority)
        for priority, (category, keywords) in enumerate(KEYWORDS.items(), 1)
        for keyword in keywords.split()
    ]
    return create_local_table(spark, rows, schemas.TABLES["category_lexicon"])
