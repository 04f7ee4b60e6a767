"""varloom: germline short-read variant analytics as Spark DataFrame jobs.

Reference preparation, read trimming, alignment post-processing, pileup calling,
gVCF handling and joint genotyping, each expressed as DataFrame transformations
that Catalyst can optimise and that scale out by contig window, sample and site.
"""

__all__ = ["session", "tables"]
