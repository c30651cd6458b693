"""Streaming jobs that incrementally update stored results as sales and journal lines arrive.

Rows can arrive more than a year late and must not be dropped, so a watermark could never evict history from Spark's
state store. History is kept in stored tables instead, and each batch reads only the partitions it can affect.
"""

from clinicmart.streaming.consults import DentalAfterConsultStream, FollowUpStream
from clinicmart.streaming.customers import ActiveCustomersStream, LapseWatchStream
from clinicmart.streaming.job import StreamingJob, arriving_files
from clinicmart.streaming.ledgers import JournalBalancesStream
from clinicmart.streaming.sales import DailyRevenueStream, EnrichedSalesStream

__all__ = [
    "ActiveCustomersStream",
    "DailyRevenueStream",
    "DentalAfterConsultStream",
    "EnrichedSalesStream",
    "FollowUpStream",
    "JournalBalancesStream",
    "LapseWatchStream",
    "StreamingJob",
    "arriving_files",
]
