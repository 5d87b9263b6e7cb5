"""linecraft: batch and streaming jobs over line-oriented text inputs, written as Spark DataFrame plans.

The library covers three families of work, each from raw input lines to typed results:

* ``words``: token counts over a text corpus (exact, per file, top-k and bounded-memory estimates);
* ``readings``: temperature readings joined to a station lookup, ranked into daily and monthly
  peaks, with validation and quarantine of malformed lines;
* ``friends``: friend suggestions from adjacency lists, plus graph statistics such as degrees,
  triangles, components and distances.

Operators live in :mod:`linecraft.operators` (DataFrame to DataFrame), column expressions in
:mod:`linecraft.functions`, readers and writers in :mod:`linecraft.sources`, runnable jobs over a
folder of tables in :mod:`linecraft.plans`, and incremental jobs in :mod:`linecraft.streaming`.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
