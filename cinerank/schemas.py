"""Record types of the raw logs and of every stored table."""

from pyspark.sql import types as T

# The twenty genre labels the statistics job ranks movies under, in their
# listed order.  Movies match a label by case-insensitive
# substring of their pipe-joined genres, so "Music" also matches "Musical" and
# "Science" never matches "Sci-Fi".
GENRES = (
    "Action", "Adventure", "Animation", "Comedy", "Crime", "Documentary",
    "Drama", "Family", "Fantasy", "Foreign", "History", "Horror", "Music",
    "Mystery", "Romance", "Science", "Tv", "Thriller", "War", "Western",
)

# Users whose id is below this bound form the recommendation cohort.
COHORT_UID_BELOW = 30800

# Zone in which the rating and tag dates are local dates.
DATE_ZONE = "America/New_York"

# --- raw inputs -----------------------------------------------------------

RAW_MOVIE_CATALOG = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RAW_RATING_LOG = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("rated_at", T.StringType()),
])

RAW_PREMIERE_RATINGS = T.StructType(RAW_RATING_LOG.fields[:3])

RAW_TAG_LOG = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("mid", T.LongType()),
    T.StructField("tag", T.StringType()),
    T.StructField("tagged_at", T.StringType()),
])

RAW_API_REQUESTS = T.StructType([
    T.StructField("req_id", T.LongType()),
    T.StructField("route", T.StringType()),
    T.StructField("arg", T.StringType()),
    T.StructField("requested_at", T.TimestampType()),
])

RAW_USER_FACTORS = T.StructType([
    T.StructField("uid", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

RAW_MOVIE_FACTORS = T.StructType([
    T.StructField("mid", T.LongType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

RAW_TABLES = {
    "movie_catalog": RAW_MOVIE_CATALOG,
    "rating_log": RAW_RATING_LOG,
    "premiere_ratings": RAW_PREMIERE_RATINGS,
    "tag_log": RAW_TAG_LOG,
    "api_requests": RAW_API_REQUESTS,
    "user_factors": RAW_USER_FACTORS,
    "movie_factors": RAW_MOVIE_FACTORS,
    "wide_user_factors": RAW_USER_FACTORS,
    "wide_movie_factors": RAW_MOVIE_FACTORS,
}

# --- stored tables --------------------------------------------------------

MOVIES = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("genres", T.StringType()),
])

RATINGS = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("mid", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
    T.StructField("timestamp", T.LongType()),
])

TAGS = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("mid", T.IntegerType()),
    T.StructField("tag", T.StringType()),
    T.StructField("timestamp", T.LongType()),
])

RATING_COUNTS = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("count", T.LongType()),
])

AVERAGE_SCORES = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("avg", T.DoubleType()),
])

GENRE_REC = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("score", T.DoubleType()),
])

GENRE_TOP = T.StructType([
    T.StructField("genres", T.StringType()),
    T.StructField("recs", T.ArrayType(GENRE_REC)),
])

USER_REC = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

USER_RECS = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("recs", T.ArrayType(USER_REC)),
])

TITLED_REC = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("mid", T.IntegerType()),
    T.StructField("score", T.DoubleType()),
])

USER_RECS_WITH_TITLES = T.StructType([
    T.StructField("uid", T.IntegerType()),
    T.StructField("recs", T.ArrayType(TITLED_REC)),
])

FACTORS = T.StructType([
    T.StructField("id", T.IntegerType()),
    T.StructField("features", T.ArrayType(T.FloatType())),
])

MOVIE_STATS = T.StructType([
    T.StructField("mid", T.IntegerType()),
    T.StructField("count", T.LongType()),
    T.StructField("score_sum", T.DoubleType()),
    T.StructField("avg", T.DoubleType()),
])
