"""reelscope: video-channel engagement analytics on Spark."""
