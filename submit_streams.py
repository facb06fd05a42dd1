"""Run the streaming jobs and keep the dashboard reports fresh.

    spark-submit --py-files tagpulse.zip submit_streams.py --tables s3://bucket/tagpulse --servers broker:9092 --topic posts
    python submit_streams.py --tables /data/live --messages /data/topic --drain

See ``tagpulse.streaming.__main__`` for the options.
"""

from tagpulse.streaming.__main__ import main

if __name__ == "__main__":
    main()
