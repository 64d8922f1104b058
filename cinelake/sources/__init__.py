"""I/O for table folders, the landing folder and shared temporary storage."""
